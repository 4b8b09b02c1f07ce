"""Library reports over copies (ejemplar) and loans (prestamo)."""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.dates import as_date, in_range, month_start, shift_months, year_bounds
from tablero.functions.numbers import exact, ratio_round_to_long, round_to_long
from tablero.operators.codes import CodeTable
from tablero.operators.numbering import number_rows
from tablero.operators.writes import TableStore, publish_view
from tablero.sources.tables import read_table, source_version

COPY_KEY = ("libroid", "ejemplarid")
# Daily fine as a share of the book's price.
DAILY_FINE = Decimal("0.03")


def distinct_loans(prestamo: DataFrame) -> DataFrame:
    return prestamo.dropDuplicates()


def book_prices(ejemplar: DataFrame) -> DataFrame:
    """One price per book (every copy carries the same price)."""
    return ejemplar.groupBy("libroid").agg(F.max("precio").alias("precio"))


# --------------------------------------------------------------------------
# staff_loan_activity


def staff_loan_activity_from(prestamo: DataFrame) -> DataFrame:
    """Loans, distinct copies, late and unreturned loans per staff member and month."""
    loans = distinct_loans(prestamo).withColumn("mes", month_start("fecha_inicio"))
    back, due = F.col("fecha_entrega"), F.col("fecha_termino")
    return loans.groupBy("empleadoid", "mes").agg(
        F.count(F.lit(1)).alias("prestamos"),
        F.count_distinct(*COPY_KEY).alias("ejemplares"),
        F.count(F.when(back > due, F.lit(1))).alias("atrasados"),
        F.count(F.when(back.isNull(), F.lit(1))).alias("sin_devolver"),
    )


def staff_loan_activity(spark: SparkSession, source: str) -> DataFrame:
    """Monthly loan activity per staff member."""
    return staff_loan_activity_from(read_table(spark, source, "prestamo"))


# --------------------------------------------------------------------------
# stock_control

# Staff members whose loans count for stock control.
STOCK_STAFF = (150, 180, 190)


def stock_control_from(ejemplar: DataFrame, prestamo: DataFrame, as_of=None, staff=STOCK_STAFF) -> DataFrame:
    """Per book: copies, copies lent by the staff in the month 24 months back, availability and flag.

    Each copy is paired with its loans of that month, so a copy lent twice
    counts twice in the total.  Loans are counted per copy before the join,
    which gives the pair count without forming the pairs.
    """
    as_of = as_date(as_of)
    start = shift_months(as_of, -24)
    end = shift_months(as_of, -23)
    loans = distinct_loans(prestamo).filter(F.col("empleadoid").isin(*staff) & in_range("fecha_inicio", start, end))
    per_copy = loans.groupBy(*COPY_KEY).agg(F.count(F.lit(1)).alias("_loans"))
    copies = ejemplar.join(per_copy, list(COPY_KEY), "left")
    per_book = copies.groupBy("libroid").agg(
        F.min("nombre_libro").alias("nombre_libro"),
        F.sum(F.coalesce("_loans", F.lit(1))).cast("bigint").alias("total_ejemplares"),
        F.count_distinct(F.when(F.col("_loans").isNotNull(), F.col("ejemplarid"))).alias("en_prestamo"),
    )
    available = F.col("total_ejemplares") - F.col("en_prestamo")
    return per_book.select(
        "libroid", "nombre_libro", "total_ejemplares", "en_prestamo",
        available.alias("disponibles"),
        ratio_round_to_long(F.col("en_prestamo") * 100, "total_ejemplares").alias("porcentaje"),
        F.when(available > 2, F.lit("S")).otherwise(F.lit("N")).alias("stock_critico"),
    )


def stock_control(spark, source, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Store the stock-control table, then add and fill ``id_control`` 1..n by book."""
    store = store or TableStore.for_source(spark, source)
    table = "control_stock_libros"
    label = f"asof-{as_date(as_of).isoformat()}"
    stored = store.read(table, store.publish(
        stock_control_from(read_table(spark, source, "ejemplar"), read_table(spark, source, "prestamo"), as_of), table, label=label
    ))
    keyed = number_rows(stored, [F.col("libroid").asc()], "id_control")
    keyed = keyed.select("id_control", *stored.columns)
    return store.read(table, store.publish(keyed, table, label=f"{label}-numerado"))


# --------------------------------------------------------------------------
# late_fines, overdue_open_loans


def late_fines_from(prestamo: DataFrame, ejemplar: DataFrame, codes: CodeTable, as_of=None) -> DataFrame:
    """Loans due two years ago and returned late: days late, fine and the rebated fine."""
    as_of = as_date(as_of)
    start, end = year_bounds(as_of.year - 2)
    back, due = F.col("fecha_entrega"), F.col("fecha_termino")
    loans = distinct_loans(prestamo).filter(back.isNotNull() & (back > due) & in_range("fecha_termino", start, end))
    loans = loans.join(book_prices(ejemplar), "libroid", "inner")
    loans = codes.describe(loans, "carreraid", "carrera", description="carrera", percentage="_rebate", how="inner")
    days = F.datediff(back, due)
    fine = exact("precio") * DAILY_FINE * days
    rebate = F.coalesce("_rebate", F.lit(Decimal("0.00"))).cast("decimal(5,2)")
    rows = loans.select(
        "prestamoid", "alumnoid", "carrera", "libroid", "precio", "fecha_termino", "fecha_entrega",
        days.cast("int").alias("dias_atraso"),
        round_to_long(fine).alias("multa"),
        rebate.alias("rebaja"),
        round_to_long(fine * (F.lit(Decimal(1)) - rebate / 100)).alias("multa_rebajada"),
    )
    numbered = number_rows(rows, [F.col("fecha_entrega").desc(), F.col("prestamoid").asc()], "orden")
    return numbered.withColumn("orden", F.col("orden").cast("int"))


def late_fines(spark, source, as_of=None, view_name: str = "multas_atraso") -> DataFrame:
    """Publish the late-return fines as a named view."""
    report = late_fines_from(
        read_table(spark, source, "prestamo"), read_table(spark, source, "ejemplar"),
        CodeTable(read_table(spark, source, "referencia")), as_of,
    )
    return publish_view(report, view_name, TableStore.for_source(spark, source))


def overdue_open_loans_from(prestamo: DataFrame, ejemplar: DataFrame, as_of=None) -> DataFrame:
    """Unreturned loans past due at ``as_of``, with days overdue and the fine accrued."""
    as_of = as_date(as_of)
    day = F.lit(as_of)
    loans = distinct_loans(prestamo).filter(
        F.col("fecha_entrega").isNull() & (F.col("fecha_inicio") <= day) & (F.col("fecha_termino") < day)
    )
    loans = loans.join(book_prices(ejemplar), "libroid", "left")
    days = F.datediff(day, F.col("fecha_termino"))
    return loans.select(
        "prestamoid", "libroid", "ejemplarid", "alumnoid", "fecha_termino",
        days.cast("int").alias("dias_atraso"), "precio",
        round_to_long(exact("precio") * DAILY_FINE * days).alias("multa_acumulada"),
    )


def overdue_open_loans(spark, source, as_of=None) -> DataFrame:
    """Open loans past due."""
    return overdue_open_loans_from(read_table(spark, source, "prestamo"), read_table(spark, source, "ejemplar"), as_of)


# --------------------------------------------------------------------------
# loan_copy_join


def bucketed_tables(spark: SparkSession, source: str, buckets: int | None = None) -> tuple[str, str]:
    """Distinct loans and copies saved as catalog tables bucketed and sorted by book.

    Both tables use the same bucket count, so a join on the book reads
    matching buckets side by side without shuffling either table.  The
    tables are named after the source's files and built once per catalog;
    each build writes to a fresh folder of the source's table store, so a
    new session never collides with files of an earlier one.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tag = source_version(spark, source, "prestamo", "ejemplar")
    loans_t, copies_t = f"prestamo_por_libro_{tag}_{n}", f"ejemplar_por_libro_{tag}_{n}"
    root = TableStore.for_source(spark, source).root
    for name, df in (
        (loans_t, distinct_loans(read_table(spark, source, "prestamo"))),
        (copies_t, read_table(spark, source, "ejemplar")),
    ):
        if not spark.catalog.tableExists(name):
            location = f"{root}/bucketed/{name}-{uuid.uuid4().hex[:12]}"
            df.write.bucketBy(n, "libroid").sortBy("libroid").option("path", location).saveAsTable(name)
    return loans_t, copies_t


def loan_copy_join_from(loans: DataFrame, copies: DataFrame) -> DataFrame:
    """Loans matched to their copy; the equi-join is on the book, the copy number is a filter."""
    c = copies.select(F.col("libroid").alias("_lib"), F.col("ejemplarid").alias("_copy"), "nombre_libro", "precio")
    joined = loans.join(c, (loans.libroid == c._lib) & (loans.ejemplarid == c._copy), "inner")
    return joined.select(
        "prestamoid", "libroid", "ejemplarid", "nombre_libro", "precio", "empleadoid",
        "fecha_inicio", "fecha_termino", "fecha_entrega",
    )


def popular_books(loans: DataFrame, buckets: int) -> list[int]:
    """Books with over a quarter of an average bucket's loans: ``4 * buckets`` at most."""
    per_book = loans.where("libroid is not null").groupBy("libroid").agg(F.count(F.lit(1)).alias("n"))
    most = per_book.agg(F.sum("n") / (4 * buckets)).scalar()
    return [r["libroid"] for r in per_book.where(F.col("n") > most).select("libroid").collect()]


def loan_copy_join(spark, source, buckets: int | None = None) -> DataFrame:
    """Join loans to copies over the two tables stored co-bucketed by book.

    The join keys are (book, copy) while the buckets are by book alone;
    ``spark.sql.requireAllClusterKeysForCoPartition=false``, which
    ``build_session`` sets, lets Spark use the book buckets of both sides as
    they are, so neither table is shuffled.  Popular books would fill a bucket's
    task; their loans are dealt by copy instead.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    loans, copies = (spark.table(name) for name in bucketed_tables(spark, source, n))
    popular = popular_books(loans, n)
    if not popular:
        return loan_copy_join_from(loans, copies)
    apart = F.col("libroid").isin(popular)
    by_copy = [df.where(apart).repartition("libroid", "ejemplarid") for df in (loans, copies)]
    return loan_copy_join_from(loans.where(~apart), copies.where(~apart)).unionByName(loan_copy_join_from(*by_copy))
