"""Checks of consulting jobs that SQL does not state: approximations, keys, chains."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablero.operators.dedup import latest_jobs, latest_jobs_ending_in
from tablero.operators.writes import TableStore
from tablero.plans.consulting import loads
from tablero.plans.consulting import reports as consulting
from tablero.sources.tables import SCHEMAS, read_table


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = consulting.approx_distinct_consultants_per_company(spark, sf001)
    exact = (
        spark.read.parquet(f"{sf001}/asesoria.parquet")
        .groupBy("cod_empresa").agg(F.count_distinct("id_profesional").alias("exact"), F.count(F.lit(1)).alias("rows"))
    )
    rows = approx.join(exact, "cod_empresa").collect()
    assert rows and len(rows) == exact.count()
    for r in rows:
        assert r.filas == r.rows
        assert abs(r.consultores_aprox - r.exact) <= 0.05 * r.exact


def test_fee_quartiles_rank_rule(spark, sf001):
    approx = {r.cod_sector: r for r in consulting.approx_fee_quantiles_by_sector(spark, sf001).collect()}
    jobs = latest_jobs(spark.read.parquet(f"{sf001}/asesoria.parquet")).filter(F.col("honorario").isNotNull())
    sectors = spark.read.parquet(f"{sf001}/empresa.parquet").select("cod_empresa", "cod_sector")
    fees = {}
    for r in jobs.join(sectors, "cod_empresa", "left").select("cod_sector", "honorario").collect():
        fees.setdefault(r.cod_sector, []).append(float(r.honorario))
    assert set(fees) == set(approx)
    for sector, values in fees.items():
        values.sort()
        n = len(values)
        got = approx[sector]
        assert got.n == n
        for q, x in ((0.25, got.p25), (0.5, got.p50), (0.75, got.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == x]
            assert ranks, (sector, q, x)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def _brute_chain(rows):
    by_run = {}
    for r in rows:
        by_run.setdefault(r["numrun_prof"], []).append(r["id_profesional"])
    parent = {}
    for r in rows:
        sups = by_run.get(r["numrun_sup"]) if r["numrun_sup"] is not None else None
        parent[r["id_profesional"]] = min(sups) if sups else None
    out = {}
    for node in parent:
        seen, cur, level = {node}, node, 0
        while parent[cur] is not None:
            cur = parent[cur]
            if cur in seen:
                out[node] = (None, None, True)
                break
            seen.add(cur)
            level += 1
        else:
            out[node] = (cur, level, False)
    return out


def test_supervision_chain_matches_brute_force(spark):
    # Made-up consultants: a chain of four, a two-node loop, a node leading into
    # the loop, a self-supervisor, a dangling supervisor and a shared run.
    people = [
        (1, 100, None), (2, 200, 100), (3, 300, 200), (4, 400, 300),
        (5, 500, 600), (6, 600, 500), (7, 700, 500),
        (8, 800, 800), (9, 900, 999), (10, 100, 900), (11, 1100, 100),
    ]
    rows = [{"id_profesional": a, "numrun_prof": b, "numrun_sup": c} for a, b, c in people]
    df = spark.createDataFrame(rows, "id_profesional bigint, numrun_prof bigint, numrun_sup bigint")
    got = {r.id_profesional: (r.raiz_id_profesional, r.nivel, r.en_ciclo) for r in loads.supervision_chain_from(df).collect()}
    assert got == _brute_chain(rows)


def test_supervision_chain_on_tables(spark, sf001):
    prof = spark.read.parquet(f"{sf001}/profesional.parquet")
    rows = [r.asDict() for r in prof.select("id_profesional", "numrun_prof", "numrun_sup").collect()]
    got = {r.id_profesional: (r.raiz_id_profesional, r.nivel, r.en_ciclo) for r in loads.supervision_chain(spark, sf001).collect()}
    assert got == _brute_chain(rows)


def test_surrogate_keys_ignore_partitioning(spark):
    schema = "id_profesional bigint, cod_empresa bigint, honorario decimal(38,10), inicio_asesoria date, fin_asesoria date"
    rows = [(i % 7, i % 3, Decimal(i), dt.date(2024, 1, 1) + dt.timedelta(days=i % 11), None) for i in range(200)]
    rows = list({(r[0], r[1], r[3]): r for r in rows}.values())
    base = spark.createDataFrame(rows, schema)
    a = {(r.id_profesional, r.cod_empresa, r.inicio_asesoria): r.id_asesoria
         for r in loads.surrogate_keys(base.repartition(1), start=5, step=3).collect()}
    b = {(r.id_profesional, r.cod_empresa, r.inicio_asesoria): r.id_asesoria
         for r in loads.surrogate_keys(base.repartition(13), start=5, step=3).collect()}
    assert a == b
    assert sorted(a.values()) == [5 + 3 * i for i in range(len(rows))]
    ordered = sorted(a, key=lambda k: (k[2], k[0], k[1]))
    assert [a[k] for k in ordered] == [5 + 3 * i for i in range(len(rows))]
    c = loads.surrogate_keys(base, step=2, stored_max=40).agg(F.min("id_asesoria"), F.max("id_asesoria")).first()
    assert tuple(c) == (42, 40 + 2 * len(rows))


def test_salary_adjustment_is_idempotent(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = {r.id_profesional: r.sueldo_nuevo for r in consulting.salary_adjustment(spark, sf001, store=store).collect()}
    second = {r.id_profesional: r.sueldo_nuevo for r in consulting.salary_adjustment(spark, sf001, store=store).collect()}
    assert first == second
    assert len(store.versions("profesional")) == 1


def test_pay_statement_refuses_nulls(spark, tmp_path):
    """A consultant without a check character, made up for the test, keeps the statement from being stored."""
    code = [("profesion", 1, "X ", None, None, None), ("isapre", 1, "Y", None, None, None), ("tramo_sueldo", 1, "R", Decimal("5.00"), 0, 10)]
    person = lambda check: (1, 11, check, "a", "b", "c", None, 1, 1, None, 5, None, 1, 1, 1, None)
    for name, check in (("bad", None), ("good", "K")):
        spark.createDataFrame(code, SCHEMAS["referencia"]).write.parquet(f"{tmp_path}/{name}/referencia.parquet")
        spark.createDataFrame([person(check)], SCHEMAS["profesional"]).write.parquet(f"{tmp_path}/{name}/profesional.parquet")
    store = TableStore(spark, f"{tmp_path}/store")
    with pytest.raises(consulting.ValidationError, match="rut"):
        consulting.pay_statement(spark, f"{tmp_path}/bad", store)
    assert not store.versions("liquidacion")
    assert consulting.pay_statement(spark, f"{tmp_path}/good", store).count() == 1


def test_only_touched_jobs_are_compared(spark, tmp_path):
    """Jobs restated into and out of the period, made up for the test; the period's filter reaches the files."""
    day, load = dt.date, lambda d: dt.datetime(2025, 6, d)
    rows = [
        (1, 1, Decimal(5), day(2025, 1, 1), day(2025, 3, 9), load(1)), (1, 1, Decimal(6), day(2025, 1, 1), day(2025, 4, 9), load(2)),
        (2, 1, Decimal(7), day(2025, 1, 1), day(2025, 4, 9), load(1)), (2, 1, Decimal(8), day(2025, 1, 1), day(2025, 3, 9), load(2)),
        (3, 1, Decimal(9), day(2025, 1, 1), day(2025, 3, 31), load(1)), (4, 1, Decimal(9), day(2025, 1, 1), None, load(1)),
        (5, 1, Decimal(9), day(2025, 1, 1), day(2025, 3, 1), load(1)), (5, 1, Decimal(9), day(2025, 1, 1), None, load(3)),
    ]
    spark.createDataFrame(rows, SCHEMAS["asesoria"]).write.parquet(f"{tmp_path}/asesoria.parquet")
    jobs = read_table(spark, str(tmp_path), "asesoria")
    found = latest_jobs_ending_in(jobs, day(2025, 3, 1), day(2025, 4, 1))
    assert {(r.id_profesional, int(r.honorario)) for r in found.collect()} == {(2, 8), (3, 9)}
    plan = found._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(fin_asesoria,2025" in plan  # among the filters that the scan applies


def test_keys_stay_and_go_on(spark, sf0001, tmp_path):
    """A second load keeps all keys, numbers only new jobs, and notices changed consultants."""
    source, store = f"{tmp_path}/source", TableStore(spark, f"{tmp_path}/store")
    jobs, people = read_table(spark, sf0001, "asesoria"), read_table(spark, sf0001, "profesional")
    read_table(spark, sf0001, "empresa").write.parquet(f"{source}/empresa.parquet")
    jobs.where("id_profesional % 3 > 0").write.parquet(f"{source}/asesoria.parquet")
    people.where("id_profesional % 5 > 0").write.parquet(f"{source}/profesional.parquet")
    key = lambda r: (r.id_profesional, r.cod_empresa, r.inicio_asesoria)
    load = lambda: {key(r): r.id_asesoria for r in loads.surrogate_key_jobs(spark, source, start=10, step=5, store=store).collect()}
    first = load()
    assert sorted(first.values()) == list(range(10, 10 + 5 * len(first), 5)) and load() == first
    jobs.where("id_profesional % 3 = 0").write.mode("append").parquet(f"{source}/asesoria.parquet")
    second = load()
    people.where("id_profesional % 5 = 0").write.mode("append").parquet(f"{source}/profesional.parquet")
    third = load()
    assert len(first) < len(second) < len(third) and first.items() <= second.items() <= third.items()
    assert sorted(third.values()) == list(range(10, 10 + 5 * len(third), 5))


def test_changes_outlive_their_source(spark, sf0001, tmp_path):
    """Sectors set by hand also hold for companies that arrive later."""
    source, store = f"{tmp_path}/source", TableStore(spark, f"{tmp_path}/store")
    companies = read_table(spark, sf0001, "empresa")
    companies.where("cod_empresa <= 2").write.parquet(f"{source}/empresa.parquet")
    consulting.update_company_sector(spark, source, 1, 3, 4, store)
    companies.where("cod_empresa > 2").write.mode("append").parquet(f"{source}/empresa.parquet")
    rows = consulting.update_company_sector(spark, source, 2, 2, 1, store).where("cod_empresa <= 3").orderBy("cod_empresa").collect()
    assert [(r.cod_sector_anterior, r.cod_sector) for r in rows] == [(4, 4), (4, 1), (4, 4)]
    stored = store.read("empresa", store.versions("empresa")[-1])
    assert stored.count() == companies.count() and stored.columns == companies.columns
