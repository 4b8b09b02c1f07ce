"""Stored results follow changed sources and parameters, and jobs survive a stop."""

import shutil

import pytest

from tablero.operators.writes import TableStore
from tablero.plans.consulting import incremental, loads
from tablero.plans.consulting import reports as consulting
from tablero.sources.tables import read_table
from tablero.streaming import tickets


@pytest.fixture
def source(sf0001, tmp_path):
    folder = tmp_path / "source"
    folder.mkdir()
    for name in ("asesoria", "profesional", "empresa", "tickets_concierto"):
        shutil.copy(f"{sf0001}/{name}.parquet", folder)
    return str(folder)


def double(spark, source, name):
    """Replace a table by one that has every row twice."""
    rows = read_table(spark, source, name)
    rows.unionByName(rows).write.parquet(f"{source}/new")
    shutil.move(f"{source}/{name}.parquet", f"{source}/old")
    shutil.move(f"{source}/new", f"{source}/{name}.parquet")


def test_lookup_sees_new_rows(spark, source):
    before = loads.company_period_lookup(spark, source, date_from="2025-01-01", date_to="2026-01-01").count()
    double(spark, source, "asesoria")
    assert loads.company_period_lookup(spark, source, date_from="2025-01-01", date_to="2026-01-01").count() == 2 * before > 0


def test_adjustment_depends_on_the_threshold(spark, source):
    total = lambda t: consulting.salary_adjustment(spark, source, "2026-06-30", threshold=t).agg({"sueldo_nuevo": "sum"}).first()[0]
    assert total(0) > total(10**12)


def test_updates_build_on_each_other(spark, source):
    consulting.update_company_sector(spark, source, 1, 1, 3)
    rows = consulting.update_company_sector(spark, source, 2, 2, 4).where("cod_empresa <= 2").orderBy("cod_empresa").collect()
    assert [r["cod_sector"] for r in rows] == [3, 4]


@pytest.mark.parametrize("stop", [incremental.JOBS_TABLE, incremental.RESULT_TABLE, incremental.LOADS_TABLE])
def test_stopped_load_resumes(spark, source, tmp_path, monkeypatch, stop):
    """A load that stops right after or before any of its writes gives the full result when run again."""
    wanted = incremental.monthly_fees_incremental(spark, source, store=TableStore(spark, f"{tmp_path}/whole"))
    store = TableStore(spark, f"{tmp_path}/stopped")
    commit = TableStore._commit

    def stopping(self, name, *rest):
        if name != incremental.LOADS_TABLE:
            commit(self, name, *rest)
        if name == stop:
            raise InterruptedError

    monkeypatch.setattr(TableStore, "_commit", stopping)
    with pytest.raises(InterruptedError):
        incremental.monthly_fees_incremental(spark, source, store=store)
    monkeypatch.setattr(TableStore, "_commit", commit)
    found = incremental.monthly_fees_incremental(spark, source, store=store)
    assert found.count() > 0 and found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0


def test_late_tickets_and_new_streams(spark, source, tmp_path):
    """Tickets in reverse load order, and a second stream over the same store, change nothing."""
    rows = read_table(spark, source, "tickets_concierto")
    for i, year in enumerate(range(2027, 2017, -1)):
        rows.where(f"year(registrado_en) = {year}").write.parquet(f"{tmp_path}/arrivals/{i:02d}")
    store = TableStore(spark, f"{tmp_path}/store")
    for run in ("a", "b"):
        tickets.start_ticket_sales(spark, f"{tmp_path}/arrivals/*", store, f"{tmp_path}/{run}", files_per_trigger=3).awaitTermination()
        counted = tickets.ticket_sales_result(store).agg({"nro_tickets": "sum"}).first()[0]
        assert counted + store.read(tickets.QUARANTINE_TABLE).distinct().count() == rows.distinct().count()
