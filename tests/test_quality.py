import pytest

from tablero.plans import available_sql, result_sql
from tablero.plans.quality import checks as reports
from tests.oracle import assert_same_rows

SQL_BACKED = available_sql("quality")


@pytest.mark.parametrize("name", SQL_BACKED)
def test_matches_result_sql(spark, sf001, duck001, name):
    df = getattr(reports, name)(spark, sf001)
    assert_same_rows(df, duck001, result_sql("quality", name))


@pytest.mark.parametrize("name", SQL_BACKED)
def test_odd_tables(spark, odd, duck_odd, name):
    df = getattr(reports, name)(spark, odd)
    assert_same_rows(df, duck_odd, result_sql("quality", name))
