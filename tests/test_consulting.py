import pytest

from tablero.plans import available_sql, result_sql
from tablero.plans.consulting import incremental, loads
from tablero.plans.consulting import reports as consulting
from tests.oracle import assert_same_rows

SQL_BACKED = available_sql("consulting")


def _job(name):
    for module in (consulting, loads, incremental):
        if hasattr(module, name):
            return getattr(module, name)
    raise AttributeError(name)


@pytest.mark.parametrize("name", SQL_BACKED)
def test_matches_result_sql(spark, sf001, duck001, name):
    df = _job(name)(spark, sf001)
    assert_same_rows(df, duck001, result_sql("consulting", name))


@pytest.mark.parametrize("name", SQL_BACKED)
def test_odd_tables(spark, odd, duck_odd, name):
    df = _job(name)(spark, odd)
    assert_same_rows(df, duck_odd, result_sql("consulting", name))
