import datetime as dt

from tablero.operators.writes import TableStore
from tablero.plans import result_sql
from tablero.plans.consulting import incremental
from tests.oracle import assert_same_rows


def test_loads_in_batches_equal_full_computation(spark, sf0001, tmp_path):
    from tests.oracle import duck_connection

    store = TableStore(spark, str(tmp_path / "store"))
    cuts = [dt.datetime(2020, 1, 1), dt.datetime(2023, 7, 1), dt.datetime(2023, 7, 1), dt.datetime(2025, 3, 1), None]
    for until in cuts:
        result = incremental.monthly_fees_incremental(spark, sf0001, until=until, store=store)
    assert_same_rows(result, duck_connection(sf0001), result_sql("consulting", "monthly_fees_incremental"))
    # A further run with nothing new changes nothing.
    again = incremental.monthly_fees_incremental(spark, sf0001, store=store)
    assert_same_rows(again, duck_connection(sf0001), result_sql("consulting", "monthly_fees_incremental"))


def test_single_load_matches(spark, odd, duck_odd, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    result = incremental.monthly_fees_incremental(spark, odd, store=store)
    assert_same_rows(result, duck_odd, result_sql("consulting", "monthly_fees_incremental"))
