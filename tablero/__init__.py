"""tablero: batch reporting jobs for business tables on Apache Spark.

The package turns raw operational tables (consulting jobs, payroll, retail
invoices and customers, store cards, library loans and one shared code
table) into validated, classified and formatted reports.  Every job is a
declarative DataFrame plan, so Catalyst prunes columns, pushes filters into
the Parquet scan and chooses join strategies, and the same code runs on a
laptop or a large cluster.

Layout:
    sources/    declared table schemas and readers
    functions/  Column helpers: text, numbers, dates, national ids
    operators/  reusable relational steps: code lookups, bands, dedup,
                numbering, validation, layouts and versioned writes
    plans/      the reports themselves, one subpackage per business area
    streaming/  Structured Streaming jobs over arriving rows
"""

__version__ = "0.1.0"
