"""Late-return risk of open loans, learned from the history of past loans.

A loan past its due date is late: its chance is 1.  The others get a
naive-Bayes score built from grouped counts, so training is a handful of
aggregations and scoring a handful of joins:

* the history holds the loans that were due before the run date, returned or
  not, as only their outcome is settled; its late rate is the base rate p;
* for each feature (staff member, programme, book, loan length in weeks,
  month the loan is due) the late rate of each value is shrunk towards p, the
  more the less these rates differ beyond chance;
* a loan's log-odds are logit(p) plus, per feature, the difference between its
  value's shrunk log-odds and logit(p).  Unseen values add 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.dates import as_date
from tablero.sources.tables import read_table


def loans_by_id(prestamo: DataFrame) -> DataFrame:
    return prestamo.dropDuplicates(["prestamoid"])


def loan_features(loans: DataFrame) -> DataFrame:
    weeks = F.floor(F.datediff("fecha_termino", "fecha_inicio") / 7).cast("int")
    return loans.select(
        "*",
        F.col("empleadoid").cast("string").alias("f_personal"),
        F.col("carreraid").cast("string").alias("f_carrera"),
        F.col("libroid").cast("string").alias("f_libro"),
        weeks.cast("string").alias("f_semanas"),
        F.month("fecha_termino").cast("string").alias("f_mes"),
    )


FEATURES = ("f_personal", "f_carrera", "f_libro", "f_semanas", "f_mes")


def _logit(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def train(history: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Base rate (one row) and the log-odds that each value of a feature adds.

    ``history`` has settled loans: one that was never returned is late.
    """
    late = F.coalesce(F.col("fecha_entrega") > F.col("fecha_termino"), F.lit(True)).cast("int")
    rows = loan_features(history).withColumn("_late", late)
    base = rows.agg(((F.sum("_late") + F.lit(0.5)) / (F.count(F.lit(1)) + F.lit(1.0))).alias("p"))
    p = F.lit(base.first()["p"])
    tables = {}
    for f in FEATURES:
        per = rows.groupBy(f).agg(F.sum("_late").alias("_k"), F.count(F.lit(1)).alias("_n"))
        # Share of the variance between values that chance doesn't explain.
        chance = F.avg((F.col("_k") - F.col("_n") * p) ** 2 / (F.col("_n") * p * (1 - p)))
        excess = per.agg(F.least(F.lit(1.0), F.greatest(F.lit(1e-9), (chance - 1) / F.greatest(F.avg("_n") - 1, F.lit(1e-9)))).alias("r")).scalar()
        prior = (1 - excess) / excess + 1
        smoothed = (F.col("_k") + prior * p) / (F.col("_n") + prior)
        tables[f] = per.select(f, (_logit(smoothed) - _logit(p)).alias(f"w_{f}"))
    return base, tables


def score(loans: DataFrame, base: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Loans with ``prob_atraso``, the modelled chance of a late return."""
    rows = loan_features(loans)
    total = F.lit(0.0)
    for f, table in tables.items():
        rows = rows.join(table, f, "left")
        total = total + F.coalesce(F.col(f"w_{f}"), F.lit(0.0))
    prior_logit = base.select(_logit(F.col("p")).alias("_b")).scalar()
    rows = rows.withColumn("_b", prior_logit)
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("_b") + total)))
    return rows.withColumn("prob_atraso", prob)


def late_return_risk(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Score loans still open at ``as_of`` by their chance of coming back late; those past due score 1."""
    as_of = as_date(as_of)
    loans = loans_by_id(read_table(spark, source, "prestamo"))
    started = loans.filter(F.col("fecha_inicio") <= F.lit(as_of))
    # What happened after the run date isn't known yet.
    back = F.when(F.col("fecha_entrega") <= F.lit(as_of), F.col("fecha_entrega"))
    started = started.withColumn("fecha_entrega", back)
    due = F.col("fecha_termino") < F.lit(as_of)
    base, tables = train(started.where(due))
    scored = score(started.where("fecha_entrega is null"), base, tables)
    scored = scored.withColumn("prob_atraso", F.when(due, 1.0).otherwise(F.col("prob_atraso")))
    band = F.when(due, "ATRASADO").when(F.col("prob_atraso") >= 0.3, "ALTO").when(F.col("prob_atraso") >= 0.15, "MEDIO").otherwise("BAJO")
    return scored.select(
        "prestamoid", "libroid", "ejemplarid", "alumnoid", "empleadoid", "fecha_inicio", "fecha_termino",
        F.round("prob_atraso", 6).alias("prob_atraso"), band.alias("riesgo"),
    )


def log_loss(scored: DataFrame) -> float:
    """Mean log loss of scored settled loans; one that was never returned is late."""
    late = F.coalesce(F.col("fecha_entrega") > F.col("fecha_termino"), F.lit(True)).cast("double")
    p = F.least(F.greatest(F.col("prob_atraso"), F.lit(1e-6)), F.lit(1 - 1e-6))
    loss = -(late * F.log(p) + (F.lit(1.0) - late) * F.log(F.lit(1.0) - p))
    return scored.agg(F.avg(loss)).first()[0] or math.nan
