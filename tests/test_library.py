import datetime as dt

import pytest

from tablero.plans import available_sql, result_sql
from tablero.plans.library import readers, reports
from tablero.sources.tables import SCHEMAS, read_table
from tests.oracle import assert_same_rows

SQL_BACKED = available_sql("library")


def job(name):
    return getattr(reports, name, None) or getattr(readers, name)


@pytest.mark.parametrize("name", SQL_BACKED)
def test_matches_result_sql(spark, sf001, duck001, name):
    df = job(name)(spark, sf001)
    assert_same_rows(df, duck001, result_sql("library", name))


@pytest.mark.parametrize("name", SQL_BACKED)
def test_odd_tables(spark, odd, duck_odd, name):
    df = job(name)(spark, odd)
    assert_same_rows(df, duck_odd, result_sql("library", name))


def test_popular_book_is_dealt_by_copy(spark, tmp_path):
    """Made-up loans, two thirds of one book: its loans join like all others."""
    day = dt.date(2025, 1, 1)
    loans = [(k, 1 if k % 3 else k, k % 40, 100, k, 1, day, day, None) for k in range(1, 3000)]
    copies = [(book, copy, f"b{book}", 5) for book in (1, 3, 6, 9) for copy in range(0, 40, 2)]
    spark.createDataFrame(loans, SCHEMAS["prestamo"]).write.parquet(f"{tmp_path}/prestamo.parquet")
    spark.createDataFrame(copies, SCHEMAS["ejemplar"]).write.parquet(f"{tmp_path}/ejemplar.parquet")
    assert reports.popular_books(read_table(spark, str(tmp_path), "prestamo"), 4) == [1]
    known = {(book, copy) for book, copy, *_ in copies}
    found = reports.loan_copy_join(spark, str(tmp_path), 4).collect()
    assert sorted(r.prestamoid for r in found) == [r[0] for r in loans if r[1:3] in known]


@pytest.mark.parametrize("few_books", [0, 3, 64])
def test_shared_readers_of_busy_readers(spark, few_books):
    """Made-up loans with one reader of every book: tiles and pairs give the same counts."""
    loans = [(book, 0) for book in range(60)] + [(k * k % 60, 1 + k % 17) for k in range(400)] + [(None, 1), (5, None), (99, 500)]
    table = spark.createDataFrame(loans * 2, "libroid long, alumnoid long")
    found = readers.books_borrowed_together_from(table, 7, few_books, tile_books=25).collect()
    of = {}
    for book, reader in loans:
        if book is not None and reader is not None:
            of.setdefault(book, set()).add(reader)
    wanted = []
    for book, own in of.items():
        best = sorted((-len(own & other), k) for k, other in of.items() if k != book and own & other)[:7]
        wanted += [(book, place, k, -n, -n / len(own)) for place, (n, k) in enumerate(best, start=1)]
    assert sorted(map(tuple, found)) == sorted(wanted)
