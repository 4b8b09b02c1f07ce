import datetime as dt
import functools
import random
import shutil
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F
from tablero.plans import batch
from tablero.plans.consulting import reports as consulting
from tablero.plans.library import risk
from tablero.plans.payroll import monthly
from tablero.sources.tables import SCHEMAS, read_table


def test_risk_learns_what_matters(spark):
    """Made-up loans: one staff member's come back late; the other columns say nothing."""
    draw = random.Random(1)
    day = dt.date(2024, 1, 1)
    rows = []
    for k in range(4000):
        staff, start = draw.choice([100, 110, 120]), day + dt.timedelta(draw.randrange(300))
        late = draw.random() < (0.7 if staff == 110 else 0.2)
        back = None if late and k % 9 == 0 else start + dt.timedelta(20 if late else 5)
        rows.append((k, draw.randrange(500), 1, staff, k, draw.randrange(9), start, start + dt.timedelta(14), back))
    loans = spark.createDataFrame(rows, SCHEMAS["prestamo"])
    base, tables = risk.train(loans.where("prestamoid < 3000"))
    held_out = loans.where("prestamoid >= 3000")
    flat = risk.log_loss(held_out.withColumn("prob_atraso", F.lit(base.first()["p"])))
    assert risk.log_loss(risk.score(held_out, base, tables)) < flat - 0.08


def test_risk_ignores_chance(spark, sf001):
    """Where nothing tells late loans apart, the score stays at the base rate."""
    loans = read_table(spark, sf001, "prestamo").dropDuplicates(["prestamoid"]).where("fecha_termino < '2026-06-30'")
    cut = F.lit(dt.date(2024, 1, 1))
    base, tables = risk.train(loans.where(F.col("fecha_inicio") < cut))
    held_out = loans.where(F.col("fecha_inicio") >= cut)
    flat = risk.log_loss(held_out.withColumn("prob_atraso", F.lit(base.first()["p"])))
    assert risk.log_loss(risk.score(held_out, base, tables)) <= flat + 0.002


def test_risk_scores_every_open_loan(spark, sf001):
    as_of = dt.date(2026, 6, 30)
    scored = {r.prestamoid: r for r in risk.late_return_risk(spark, sf001).collect()}
    loans = {r.prestamoid: r for r in read_table(spark, sf001, "prestamo").collect()}
    wanted = {k for k, r in loans.items() if r.fecha_inicio <= as_of and (r.fecha_entrega is None or r.fecha_entrega > as_of)}
    assert set(scored) == wanted
    assert all((r.prob_atraso == 1) == (r.fecha_termino < as_of) and r.prob_atraso > 0 for r in scored.values())


def test_batch_run_prepares_common_steps_once(spark, tmp_path):
    """Reports of one run share their first step, and give what they give alone; made-up jobs, restated or without a start."""
    day = dt.date(2025, 3, 10)
    jobs = [(k % 7, k % 3, Decimal(1000 + k), day - dt.timedelta(k % 50), day + dt.timedelta(k % 40), dt.datetime(2025, 5, 1 + k % 9)) for k in range(200)]
    jobs += [(1, 1, Decimal(5), None, day, dt.datetime(2025, 5, 1)), (1, 1, Decimal(7), day, day + dt.timedelta(90), dt.datetime(2025, 6, 1))]
    pay = [(w, 1, m, 2025, kind, 900, 10, None, 5, 30, 20) for w in (1, 2) for m in (1, 2) for kind in "HD"]
    tickets = [(1, "05/01/2025", 100, 1, 1, 9, None), (2, "sin fecha", 100, 1, 1, 8, None)]
    people = [(k, k, "1", "A", "B", "C", 1, 1, 1, 1, 100, None, 1, 1, 1, None) for k in range(7)]
    rows = {"asesoria": jobs, "haberes_descuentos": pay, "tickets_concierto": tickets, "profesional": people}
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    plans = {}

    def watched(report):
        @functools.wraps(report)
        def run(*args, **options):
            result = report(*args, **options)
            plans[report.__name__] = result._jdf.queryExecution().optimizedPlan().toString()
            return result
        return run

    reports = {r.__name__: r for r in (
        consulting.company_year_activity, consulting.fees_and_salary, consulting.fee_revisions_by_closing,
        monthly.branch_payroll_summary, monthly.seller_monthly_pay,
    )}
    stored = batch.report_batch_run(spark, str(tmp_path), dt.date(2026, 6, 30), reports=[watched(r) for r in reports.values()]).collect()
    assert len(plans) == len(reports) and all("InMemoryRelation" in plan for plan in plans.values())
    for r in stored:
        dated = {"as_of": dt.date(2026, 6, 30)} if "fee" in r.reporte else {}
        alone = reports[r.reporte](spark, str(tmp_path), **dated)
        assert "InMemoryRelation" not in alone._jdf.queryExecution().optimizedPlan().toString()
        assert r.filas and Counter(alone.collect()) == Counter(spark.read.parquet(r.ruta).collect())
