"""Consulting reports over jobs (asesoria), consultants, companies and codes.

Every report starts from ``latest_jobs``: one row per job key, the latest
load winning.  Measures are pre-aggregated per (consultant, company) or per
(company, period) before joining the dimensions, so a client that owns a
large share of all jobs contributes few rows to any join or shuffle.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.functions.dates import as_date, month_bounds, month_start, shift_months, whole_years, year_bounds
from tablero.functions.ids import rut_text
from tablero.functions.numbers import exact, ratio_round, ratio_round_to_long, round_to_long
from tablero.functions.text import capitalize_words, join_words
from tablero.operators.bands import band_join
from tablero.operators.codes import CodeTable
from tablero.operators.dedup import JOB_KEY, latest_jobs, latest_jobs_ending_in, loads_by_job
from tablero.operators.writes import TableStore, publish_view
from tablero.sources.tables import read_table, source_version

def _fee() -> Column:
    return F.col("honorario")


def _fee_or_zero() -> Column:
    return F.coalesce(F.col("honorario"), F.lit(Decimal(0)))


def consultant_name(first="nombre", last1="appaterno", last2="apmaterno", order="surnames") -> Column:
    """Name parts joined by single blanks, then each word capitalised."""
    parts = (last1, last2, first) if order == "surnames" else (first, last1, last2)
    return capitalize_words(join_words(*parts))


def _money2(col: Column) -> Column:
    return col.cast("decimal(38,2)")


def _sector_of(empresa: DataFrame) -> DataFrame:
    return empresa.select("cod_empresa", "cod_sector")


# --------------------------------------------------------------------------
# cross_sector_consultants


def cross_sector_consultants_from(asesoria, empresa, profesional, as_of=None) -> DataFrame:
    """Consultants with jobs in both banking (3) and retail (4), with finished-job totals."""
    as_of = as_date(as_of)
    done = F.col("fin_asesoria") <= F.lit(as_of)
    pair = latest_jobs(asesoria).groupBy("id_profesional", "cod_empresa").agg(
        F.count(F.when(done, F.lit(1))).alias("n_fin"),
        F.sum(F.when(done, _fee_or_zero())).alias("m_fin"),
    )
    pair = pair.join(_sector_of(empresa), "cod_empresa", "inner")
    s = F.col("cod_sector")
    per = pair.groupBy("id_profesional").agg(
        F.max((s == 3).cast("int")).alias("_has3"),
        F.max((s == 4).cast("int")).alias("_has4"),
        F.sum(F.when(s.isNotNull(), F.col("n_fin"))).alias("_known_fin"),
        F.sum(F.when(s == 3, F.col("n_fin"))).alias("nro_banca"),
        F.sum(F.when(s == 3, F.col("m_fin"))).alias("_m3"),
        F.sum(F.when(s == 4, F.col("n_fin"))).alias("nro_retail"),
        F.sum(F.when(s == 4, F.col("m_fin"))).alias("_m4"),
    )
    per = per.filter((F.col("_has3") == 1) & (F.col("_has4") == 1) & (F.col("_known_fin") > 0))
    people = profesional.select("id_profesional", consultant_name().alias("nombre"))
    rows = per.join(people, "id_profesional", "inner")
    zero = F.lit(Decimal(0))
    m3, m4 = F.coalesce("_m3", zero), F.coalesce("_m4", zero)
    n3, n4 = F.coalesce("nro_banca", F.lit(0)), F.coalesce("nro_retail", F.lit(0))
    return rows.select(
        "id_profesional", "nombre",
        n3.cast("bigint").alias("nro_banca"), round_to_long(m3).alias("monto_banca"),
        n4.cast("bigint").alias("nro_retail"), round_to_long(m4).alias("monto_retail"),
        (n3 + n4).cast("bigint").alias("total_asesorias"), round_to_long(m3 + m4).alias("total_honorarios"),
    )


def cross_sector_consultants(spark, source, as_of=None) -> DataFrame:
    """Consultants working for both banking and retail clients."""
    return cross_sector_consultants_from(
        read_table(spark, source, "asesoria"), read_table(spark, source, "empresa"),
        read_table(spark, source, "profesional"), as_of,
    )


# --------------------------------------------------------------------------
# monthly_fees


def fee_summary(jobs: DataFrame, keys: list[str]) -> DataFrame:
    """Count of jobs and exact sum, count, min and max of non-null fees per key."""
    return jobs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("nro_asesorias"),
        F.sum(_fee()).alias("_sum"),
        F.count(_fee()).alias("_n_fee"),
        F.min(_fee()).alias("_min"),
        F.max(_fee()).alias("_max"),
    )


def monthly_fees_from(asesoria, profesional, codes: CodeTable, as_of=None, month: int = 4) -> DataFrame:
    """Per consultant, jobs that ended in ``month`` of the previous year, with rounded fee statistics."""
    as_of = as_date(as_of)
    start, end = month_bounds(as_of.year - 1, month)
    summary = fee_summary(latest_jobs_ending_in(asesoria, start, end), ["id_profesional"])
    people = codes.describe(profesional, "cod_profesion", "profesion", description="profesion", how="inner")
    people = codes.describe(people, "cod_comuna", "comuna", description="comuna")
    people = people.select("id_profesional", consultant_name().alias("nombre"), "profesion", "comuna")
    rows = summary.join(people, "id_profesional", "inner")
    return rows.select(
        "id_profesional", "nombre", "profesion", "comuna",
        F.col("nro_asesorias").cast("bigint"),
        round_to_long("_sum").alias("monto_total"),
        ratio_round_to_long("_sum", "_n_fee").alias("promedio"),
        round_to_long("_min").alias("minimo"),
        round_to_long("_max").alias("maximo"),
    )


def monthly_fees(spark, source, as_of=None, month: int = 4, store: TableStore | None = None) -> DataFrame:
    """Store the monthly fee report for that month (replacing earlier runs) and read it back."""
    as_of = as_date(as_of)
    report = monthly_fees_from(
        read_table(spark, source, "asesoria"), read_table(spark, source, "profesional"),
        CodeTable(read_table(spark, source, "referencia")), as_of, month,
    )
    store = store or TableStore.for_source(spark, source)
    name = f"honorarios_mensuales/{as_of.year - 1}-{month:02d}"
    return store.read(name, store.publish(report, name))


# --------------------------------------------------------------------------
# fees_and_salary, salary_adjustment, fees_and_salary_after_adjustment


def month_fee_totals(asesoria: DataFrame, as_of: dt.date, month: int) -> DataFrame:
    """Per consultant with a job ending in ``month`` of the previous year: fee sum, null as 0."""
    start, end = month_bounds(as_of.year - 1, month)
    jobs = latest_jobs_ending_in(asesoria, start, end)
    return jobs.groupBy("id_profesional").agg(F.sum(_fee_or_zero()).alias("_fees"))


def fees_and_salary_from(asesoria, profesional, as_of=None, month: int = 3) -> DataFrame:
    """Consultants with positive fees in ``month`` of last year, beside their salary."""
    as_of = as_date(as_of)
    totals = month_fee_totals(asesoria, as_of, month).filter(F.col("_fees") > 0)
    people = profesional.select("id_profesional", consultant_name().alias("nombre"), "sueldo")
    rows = totals.join(people, "id_profesional", "inner")
    return rows.select("id_profesional", "nombre", round_to_long("_fees").alias("honorarios"), "sueldo")


def fees_and_salary(spark, source, as_of=None, month: int = 3) -> DataFrame:
    """March fees of last year beside each consultant's salary."""
    return fees_and_salary_from(
        read_table(spark, source, "asesoria"), read_table(spark, source, "profesional"), as_of, month
    )


def adjusted_consultants(asesoria, profesional, as_of=None, month: int = 3, threshold: int = 1_000_000) -> DataFrame:
    """The consultant table with ``sueldo`` raised 10% or 15% for consultants with jobs that month."""
    as_of = as_date(as_of)
    totals = month_fee_totals(asesoria, as_of, month)
    joined = profesional.join(totals, "id_profesional", "left")
    salary = exact("sueldo")
    raised = F.when(F.col("_fees") < F.lit(threshold), round_to_long(salary * Decimal("1.10"))).otherwise(
        round_to_long(salary * Decimal("1.15"))
    )
    new_salary = F.when(F.col("_fees").isNull(), F.col("sueldo")).otherwise(raised).cast("bigint")
    return joined.select(*[new_salary.alias(c) if c == "sueldo" else F.col(c) for c in profesional.columns])


def adjustment_label(as_of: dt.date, month: int, threshold: int, version: str) -> str:
    return f"ajuste-{as_of.year - 1}-{month:02d}-{threshold}-{version}"


def salary_adjustment(spark, source, as_of=None, month: int = 3, threshold: int = 1_000_000,
                      store: TableStore | None = None) -> DataFrame:
    """Write the adjusted consultant table as a version named by the adjusted period.

    The version is computed from the source table, never from an already
    adjusted version, and a committed version for the same period is reused,
    so a rerun or a restart never raises pay twice.
    """
    as_of = as_date(as_of)
    store = store or TableStore.for_source(spark, source)
    base = read_table(spark, source, "profesional")
    name, label = "profesional", adjustment_label(
        as_of, month, threshold, source_version(spark, source, "asesoria", "profesional")
    )
    path = store.committed_path(name, label)
    if path is None:
        adjusted = adjusted_consultants(read_table(spark, source, "asesoria"), base, as_of, month, threshold)
        path = store.publish(adjusted, name, label=label)
    new = store.read(name, path).select("id_profesional", F.col("sueldo").alias("sueldo_nuevo"))
    return base.select("id_profesional", F.col("sueldo").alias("sueldo_anterior")).join(
        new, "id_profesional", "inner"
    )


def fees_and_salary_after_adjustment(spark, source, as_of=None, month: int = 3, threshold: int = 1_000_000,
                                     store: TableStore | None = None) -> DataFrame:
    """The fees report before and after the adjustment: both salaries side by side."""
    before = fees_and_salary(spark, source, as_of, month)
    after = salary_adjustment(spark, source, as_of, month, threshold, store)
    return before.join(after, "id_profesional", "inner").select(
        "id_profesional", "nombre", "honorarios",
        F.col("sueldo").alias("sueldo_antes"), F.col("sueldo_nuevo").alias("sueldo_despues"),
    )


# --------------------------------------------------------------------------
# company_tiers


def company_tiers_from(asesoria, empresa, as_of=None, divisor: int = 12) -> DataFrame:
    """Client companies with jobs ended last year: tier, tax refund and promotion."""
    as_of = as_date(as_of)
    start, end = year_bounds(as_of.year - 1)
    n = latest_jobs_ending_in(asesoria, start, end).groupBy("cod_empresa").agg(
        F.count(F.lit(1)).alias("n_asesorias")
    )
    rows = empresa.join(n, "cod_empresa", "inner")
    m = ratio_round_to_long("n_asesorias", F.lit(divisor))
    rows = rows.withColumn("asesorias_anuales", m)
    m = F.col("asesorias_anuales")
    tier = (
        F.when(m > 5, F.lit("CLIENTE PREMIUM"))
        .when(m >= 3, F.lit("CLIENTE"))
        .otherwise(F.lit("CLIENTE POCO CONCURRIDO"))
    )
    nn = F.col("n_asesorias")
    promo = (
        F.when((m > 5) & (nn >= 7), F.lit("1 ASESORIA GRATIS"))
        .when(m > 5, F.lit("1 ASESORIA 40% DE DESCUENTO"))
        .when((m >= 3) & (nn == 5), F.lit("1 ASESORIA 30% DE DESCUENTO"))
        .when(m >= 3, F.lit("1 ASESORIA 20% DE DESCUENTO"))
        .otherwise(F.lit("CAPTAR CLIENTE"))
    )
    return rows.select(
        "cod_empresa",
        rut_text("rut_empresa", "dv_empresa").alias("rut"),
        F.upper("nombre_empresa").alias("nombre"),
        F.col("iva_declarado").alias("iva"),
        whole_years("fecha_iniciacion_actividades", as_of).alias("anios"),
        nn.cast("bigint").alias("n_asesorias"),
        m.cast("bigint").alias("asesorias_anuales"),
        round_to_long(exact("iva_declarado") * m / 100).alias("devolucion_iva"),
        tier.alias("tipo_cliente"),
        promo.alias("promocion"),
    )


def company_tiers(spark, source, as_of=None, divisor: int = 12, view_name: str = "empresas_por_tramo") -> DataFrame:
    """Publish the yearly client tiers as a named view."""
    report = company_tiers_from(read_table(spark, source, "asesoria"), read_table(spark, source, "empresa"), as_of, divisor)
    return publish_view(report, view_name, TableStore.for_source(spark, source))


# --------------------------------------------------------------------------
# pay_statement

# Travel bonus per contract type 1 to 4, in pesos; other types get none.
TRAVEL_BONUS = {1: 150_000, 2: 120_000, 3: 60_000, 4: 50_000}


class ValidationError(ValueError):
    """Raised when a table fails validation and is not published."""


def _travel_bonus() -> Column:
    travel = F.lit(0)
    for code, amount in sorted(TRAVEL_BONUS.items(), reverse=True):
        travel = F.when(F.col("cod_tpcontrato") == code, F.lit(amount)).otherwise(travel)
    return travel


def pay_statement_from(profesional, codes: CodeTable) -> DataFrame:
    """Monthly pay statement per consultant and salary band."""
    rows = codes.describe(profesional, "cod_profesion", "profesion", description="profesion", how="inner")
    rows = codes.describe(rows, "cod_isapre", "isapre", description="isapre", how="inner")
    rows = band_join(rows, "sueldo", codes.bands("tramo_sueldo"), code="_band", rate="_pct", how="inner")
    salary = exact("sueldo")
    rate = F.coalesce(F.col("comision"), F.lit(Decimal("0.000"))).cast("decimal(4,3)")
    travel = _travel_bonus()
    commission = salary * rate
    fee = salary * F.col("_pct") / 100
    return rows.select(
        "id_profesional",
        rut_text("numrun_prof", "dvrun_prof", grouped=False, upper=True).alias("rut"),
        consultant_name(order="given").alias("nombre"),
        "profesion", "isapre", "sueldo",
        rate.alias("tasa_comision"),
        round_to_long(commission).alias("valor_comision"),
        round_to_long(fee).alias("monto_honorario"),
        travel.cast("bigint").alias("bono_movilizacion"),
        round_to_long(salary + commission + fee + travel).alias("total_pagar"),
    )


def monthly_allocation_detail_from(asesoria, profesional, codes: CodeTable) -> DataFrame:
    """Per consultant and month of job end: jobs, fees, and the allowances they earn.

    The contract type's percentage applies to the month's fees, the profession's
    to the salary; the travel extra depends on the contract type.  A missing
    code earns no allowance.
    """
    done = latest_jobs(asesoria).where("fin_asesoria is not null").withColumn("mes", month_start("fin_asesoria"))
    months = done.groupBy("id_profesional", "mes").agg(F.count(F.lit(1)).alias("nro_asesorias"), F.sum(_fee_or_zero()).alias("_fees"))
    people = codes.describe(profesional, "cod_tpcontrato", "tipo_contrato", percentage="_contract")
    people = codes.describe(people, "cod_profesion", "profesion", description="profesion", percentage="_profession")
    people = people.select(
        "id_profesional", consultant_name().alias("nombre"), "profesion", "_contract",
        _travel_bonus().cast("bigint").alias("monto_movil_extra"),
        F.coalesce(round_to_long(exact("sueldo") * F.col("_profession") / 100), F.lit(0)).alias("monto_asig_profesion"),
    )
    rows = months.join(people, "id_profesional").select(
        "id_profesional", "mes", "nombre", "profesion", "nro_asesorias",
        round_to_long("_fees").alias("monto_honorarios"), "monto_movil_extra",
        F.coalesce(round_to_long(F.col("_fees") * F.col("_contract") / 100), F.lit(0)).alias("monto_asig_tipocont"),
        "monto_asig_profesion",
    )
    total = F.col("monto_movil_extra") + F.col("monto_asig_tipocont") + F.col("monto_asig_profesion")
    return rows.withColumn("monto_total_asignaciones", total)


def monthly_allocation_detail(spark, source) -> DataFrame:
    """Monthly jobs, fees and allowances of every consultant."""
    return monthly_allocation_detail_from(
        read_table(spark, source, "asesoria"), read_table(spark, source, "profesional"),
        CodeTable(read_table(spark, source, "referencia")),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """One row: the number of nulls in every column."""
    return df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in df.columns])


def pay_statement(spark, source, store: TableStore | None = None) -> DataFrame:
    """Validate that no column is null, then store the statement table (replacing earlier runs)."""
    statement = pay_statement_from(read_table(spark, source, "profesional"), CodeTable(read_table(spark, source, "referencia")))
    store = store or TableStore.for_source(spark, source)
    # Written to a staging version first, so validation and publication read
    # the same rows and the plan runs once.
    staged = store.read("pago_staging", store.publish(statement, "pago_staging", label="stage"))
    counts = null_counts(staged).first().asDict()
    bad = {c: n for c, n in counts.items() if n}
    if bad:
        raise ValidationError(f"pay statement has null values: {bad}")
    return store.read("liquidacion", store.publish(staged, "liquidacion"))


# --------------------------------------------------------------------------
# consultant_sector_matrix, consultant_year_summary, fees_by_sector_month


def consultant_sector_matrix_from(asesoria, empresa, as_of=None) -> DataFrame:
    """Per consultant, finished jobs and fee totals in each of the four sectors."""
    as_of = as_date(as_of)
    done = latest_jobs(asesoria).filter(F.col("fin_asesoria") <= F.lit(as_of))
    pair = done.groupBy("id_profesional", "cod_empresa").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(_fee_or_zero()).alias("_m")
    )
    pair = pair.join(_sector_of(empresa), "cod_empresa", "left")
    s = F.col("cod_sector")
    aggs = []
    for k in (1, 2, 3, 4):
        aggs.append(F.coalesce(F.sum(F.when(s == k, F.col("_n"))), F.lit(0)).cast("bigint").alias(f"n_s{k}"))
        aggs.append(F.sum(F.when(s == k, F.col("_m"))).alias(f"_m{k}"))
    aggs.append(F.coalesce(F.sum(F.when(s.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_sin_sector"))
    aggs.append(F.sum("_n").cast("bigint").alias("n_total"))
    per = pair.groupBy("id_profesional").agg(*aggs)
    cols = ["id_profesional"]
    for k in (1, 2, 3, 4):
        cols += [f"n_s{k}", F.coalesce(round_to_long(f"_m{k}"), F.lit(0)).cast("bigint").alias(f"monto_s{k}")]
    return per.select(*cols, "n_sin_sector", "n_total")


def consultant_sector_matrix(spark, source, as_of=None) -> DataFrame:
    """Finished jobs and fees per consultant and sector."""
    return consultant_sector_matrix_from(read_table(spark, source, "asesoria"), read_table(spark, source, "empresa"), as_of)


def consultant_year_summary_from(asesoria) -> DataFrame:
    """Per consultant and year of job end: jobs, companies and fee statistics with two decimals."""
    jobs = latest_jobs(asesoria).filter(F.col("fin_asesoria").isNotNull()).withColumn("anio", F.year("fin_asesoria"))
    per = jobs.groupBy("id_profesional", "anio").agg(
        F.count(F.lit(1)).alias("nro_asesorias"),
        F.count_distinct("cod_empresa").alias("nro_empresas"),
        F.sum(_fee()).alias("_sum"), F.count(_fee()).alias("_n"), F.min(_fee()).alias("_min"), F.max(_fee()).alias("_max"),
    )
    return per.select(
        "id_profesional", F.col("anio").cast("int"), "nro_asesorias", "nro_empresas",
        _money2(F.col("_sum")).alias("monto_total"),
        _money2(ratio_round("_sum", "_n", 2)).alias("promedio"),
        _money2(F.col("_min")).alias("minimo"),
        _money2(F.col("_max")).alias("maximo"),
    )


def consultant_year_summary(spark, source) -> DataFrame:
    """Yearly job and fee summary per consultant."""
    return consultant_year_summary_from(read_table(spark, source, "asesoria"))


def fees_by_sector_month_from(asesoria, empresa, codes: CodeTable) -> DataFrame:
    """Monthly jobs and fees per sector, with the month's share of the sector's year."""
    jobs = latest_jobs(asesoria).filter(F.col("fin_asesoria").isNotNull()).withColumn("mes", month_start("fin_asesoria"))
    per_company = jobs.groupBy("cod_empresa", "mes").agg(F.count(F.lit(1)).alias("_n"), F.sum(_fee()).alias("_m"))
    per_company = per_company.join(_sector_of(empresa), "cod_empresa", "left")
    per = per_company.groupBy("cod_sector", "mes").agg(
        F.sum("_n").cast("bigint").alias("nro_asesorias"),
        F.coalesce(F.sum("_m"), F.lit(Decimal(0))).alias("_monto"),
    )
    year = Window.partitionBy("cod_sector", F.year("mes"))
    per = per.withColumn("_year_total", F.sum("_monto").over(year))
    per = codes.describe(per, "cod_sector", "sector", description="sector")
    return per.select(
        F.col("cod_sector").cast("int"), "sector", "mes", "nro_asesorias",
        _money2(F.col("_monto")).alias("monto"),
        ratio_round("_monto", "_year_total", 4).cast("decimal(10,4)").alias("participacion"),
    )


def fees_by_sector_month(spark, source) -> DataFrame:
    """Monthly fee series per sector."""
    return fees_by_sector_month_from(
        read_table(spark, source, "asesoria"), read_table(spark, source, "empresa"),
        CodeTable(read_table(spark, source, "referencia")),
    )


# --------------------------------------------------------------------------
# late_arrivals, job_restatements, company_year_activity


def late_arrivals_from(asesoria, days: int = 30) -> DataFrame:
    """Per month of job end (or start, for open jobs): rows, rows loaded late and the worst delay."""
    ref = F.coalesce("fin_asesoria", "inicio_asesoria")
    lateness = F.datediff(F.to_date("registrado_en"), ref)
    rows = asesoria.select(month_start(ref).alias("mes"), lateness.alias("_late"))
    return rows.groupBy("mes").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count(F.when(F.col("_late") > days, F.lit(1))).alias("tardias"),
        F.max("_late").cast("int").alias("max_atraso"),
    )


def late_arrivals(spark, source, days: int = 30) -> DataFrame:
    """Late-loaded job rows per month."""
    return late_arrivals_from(read_table(spark, source, "asesoria"), days)


def job_restatements_from(asesoria) -> DataFrame:
    """Jobs loaded more than once with different values: first and latest fee and load time."""
    distinct = asesoria.dropDuplicates()
    per = distinct.groupBy(*JOB_KEY).agg(
        F.count(F.lit(1)).alias("versiones"),
        F.min(F.struct("registrado_en", "honorario")).alias("_first"),
        F.max(F.struct("registrado_en", "honorario")).alias("_last"),
    )
    return per.filter(F.col("versiones") >= 2).select(
        *JOB_KEY, "versiones",
        F.col("_first.honorario").alias("honorario_primero"),
        F.col("_last.honorario").alias("honorario_ultimo"),
        F.col("_first.registrado_en").alias("cargado_primero"),
        F.col("_last.registrado_en").alias("cargado_ultimo"),
    )


def job_restatements(spark, source) -> DataFrame:
    """Restated consulting jobs."""
    return job_restatements_from(read_table(spark, source, "asesoria"))


def job_fee_history_from(asesoria) -> DataFrame:
    """Every job's fee and end date by load time: one row per version, valid from ``desde`` until ``hasta``.

    Of several rows with one load time, the largest fee counts, then the latest
    end date.  A load that changes neither value adds no version.
    """
    loads = loads_by_job(asesoria).groupBy(*JOB_KEY, "registrado_en").agg(F.max(F.struct("honorario", "fin_asesoria")).alias("_now"))
    job = Window.partitionBy(*JOB_KEY).orderBy("registrado_en")
    before = F.lag("_now").over(job)
    changed = loads.withColumn("_new", before.isNull() | ~before.eqNullSafe(F.col("_now"))).where("_new")
    return changed.select(
        *JOB_KEY, F.col("registrado_en").alias("desde"), F.lead("registrado_en").over(job).alias("hasta"),
        "_now.honorario", "_now.fin_asesoria",
    )


def job_fee_history(spark, source, store: TableStore | None = None) -> DataFrame:
    """Store the history of job fees, replacing an earlier run, and read it back."""
    store = store or TableStore.for_source(spark, source)
    name = "historial_honorarios"
    return store.read(name, store.publish(job_fee_history_from(read_table(spark, source, "asesoria")), name))


def fee_revisions_by_closing_from(asesoria, since: dt.date | str = dt.date(2018, 1, 1), as_of=None) -> DataFrame:
    """Jobs and fees of each month as known at each monthly closing since then, and the change from the closing before.

    A version of a job counts from the closing after its load until the one
    after it was replaced.  Each version therefore adds to one closing and takes
    away from another; running totals of these few sums give every closing.
    """
    since, as_of = as_date(since), as_date(as_of)
    first, end = since.replace(day=1), as_of + dt.timedelta(days=1)
    last = shift_months(end, -1)  # month of the last closing on or before the run date
    versions = job_fee_history_from(asesoria).where(F.col("fin_asesoria") >= F.lit(first)).withColumn("mes", month_start("fin_asesoria"))
    steps = F.array(F.struct(month_start("desde").alias("cierre"), F.lit(1).alias("sign")), F.struct(month_start("hasta").alias("cierre"), F.lit(-1).alias("sign")))
    steps = versions.select("mes", _fee_or_zero().alias("fee"), F.inline(steps)).where("cierre is not null")
    # What is known before a month begins shows at its own closing first.
    steps = steps.groupBy("mes", F.greatest("mes", "cierre").alias("cierre")).agg(F.sum("sign").alias("n"), F.sum(F.col("fee") * F.col("sign")).alias("fees"))
    months = lambda start: F.explode(F.sequence(start, F.lit(last), F.expr("interval 1 month")))
    grid = asesoria.sparkSession.range(1 if first <= last else 0).select(months(F.lit(first)).alias("mes")).select("mes", months(F.col("mes")).alias("cierre"))
    known = Window.partitionBy("mes").orderBy("cierre")
    total = lambda name: F.coalesce(F.sum(name).over(known), F.lit(0))
    rows = grid.join(steps, ["mes", "cierre"], "left").select(
        "mes", F.last_day("cierre").alias("cierre"), total("n").cast("bigint").alias("nro_asesorias"), _money2(F.round(total("fees"), 2)).alias("monto")
    )
    return rows.withColumn("cambio", _money2(F.col("monto") - F.lag("monto").over(known)))


def fee_revisions_by_closing(spark, source, since: dt.date | str = dt.date(2018, 1, 1), as_of=None) -> DataFrame:
    """How each month's fees changed from closing to closing."""
    return fee_revisions_by_closing_from(read_table(spark, source, "asesoria"), since, as_of)


def company_year_activity_from(asesoria, empresa) -> DataFrame:
    """Per company and year of job end: jobs, distinct consultants and fees."""
    jobs = latest_jobs(asesoria).filter(F.col("fin_asesoria").isNotNull()).withColumn("anio", F.year("fin_asesoria"))
    per = jobs.groupBy("cod_empresa", "anio").agg(
        F.count(F.lit(1)).alias("nro_asesorias"),
        F.count_distinct("id_profesional").alias("nro_consultores"),
        F.coalesce(F.sum(_fee()), F.lit(Decimal(0))).alias("_m"),
    )
    known = empresa.select("cod_empresa", F.lit(True).alias("_known")).dropDuplicates(["cod_empresa"])
    per = per.join(known, "cod_empresa", "left")
    return per.select(
        "cod_empresa", F.col("anio").cast("int"),
        F.coalesce("_known", F.lit(False)).alias("conocida"),
        "nro_asesorias", "nro_consultores", _money2(F.col("_m")).alias("monto"),
    )


def company_year_activity(spark, source) -> DataFrame:
    """Yearly activity per client company."""
    return company_year_activity_from(read_table(spark, source, "asesoria"), read_table(spark, source, "empresa"))


# --------------------------------------------------------------------------
# approximate statistics


def approx_distinct_consultants_per_company_from(asesoria, rsd: float = 0.01) -> DataFrame:
    """Per company: exact row count and a HyperLogLog++ estimate of distinct consultants."""
    return asesoria.groupBy("cod_empresa").agg(
        F.count(F.lit(1)).alias("filas"),
        F.approx_count_distinct("id_profesional", rsd).cast("double").alias("consultores_aprox"),
    )


def approx_distinct_consultants_per_company(spark, source) -> DataFrame:
    """Approximate distinct consultants per company."""
    return approx_distinct_consultants_per_company_from(read_table(spark, source, "asesoria"))


def approx_fee_quantiles_by_sector_from(asesoria, empresa, accuracy: int = 10_000) -> DataFrame:
    """Approximate fee quartiles per sector (rank error at most 1/accuracy of n)."""
    jobs = latest_jobs(asesoria).filter(_fee().isNotNull())
    jobs = jobs.join(_sector_of(empresa), "cod_empresa", "left")
    q = F.percentile_approx(_fee().cast("double"), [0.25, 0.5, 0.75], accuracy)
    per = jobs.groupBy("cod_sector").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select(
        F.col("cod_sector").cast("int"), "n",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
    )


def approx_fee_quantiles_by_sector(spark, source) -> DataFrame:
    """Approximate fee quartiles per sector."""
    return approx_fee_quantiles_by_sector_from(read_table(spark, source, "asesoria"), read_table(spark, source, "empresa"))


# --------------------------------------------------------------------------
# company_name_search, update_company_sector


def company_name_search_from(empresa, word: str = "BANCO") -> DataFrame:
    """Companies whose upper-cased name contains the upper-cased word."""
    hit = F.upper("nombre_empresa").contains(F.upper(F.lit(word)))
    return empresa.filter(hit).select("cod_empresa", "nombre_empresa", "cod_sector")


def company_name_search(spark, source, word: str = "BANCO") -> DataFrame:
    """Find companies by a word in their name."""
    return company_name_search_from(read_table(spark, source, "empresa"), word)


SECTOR_CHANGES = "empresa_cambios_sector"


def sector_after(changes: list[tuple[int, int, int]]) -> Column:
    """``cod_sector`` after changes (first code, last code, new sector), of which the last counts."""
    new = F.col("cod_sector")
    if changes:
        cases = [(F.col("cod_empresa").between(lo, hi), F.lit(sector)) for lo, hi, sector in reversed(changes)]
        first = F.when(*cases[0])
        for case in cases[1:]:
            first = first.when(*case)
        new = first.otherwise(new)
    return new.cast("int")


def updated_companies(empresa, lo: int, hi: int, sector: int) -> DataFrame:
    """The company table with ``cod_sector`` set for codes in [lo, hi]."""
    return empresa.withColumn("cod_sector", sector_after([(lo, hi, sector)]))


def update_company_sector(spark, source, lo: int = 1, hi: int = 50, sector: int = 1,
                          store: TableStore | None = None) -> DataFrame:
    """Write a new version of the company table with the sector set in a code range.

    Every change is kept in a table of its own.  A version is the source with
    all changes made so far, in their order, so earlier changes also hold after
    the source brings new companies or other values.  Repeating the last change
    returns its result.
    """
    store = store or TableStore.for_source(spark, source)
    changes: list[tuple[int, int, int]] = []
    if store.current_parts(SECTOR_CHANGES):
        changes = [(r["desde"], r["hasta"], r["cod_sector"]) for r in store.read(SECTOR_CHANGES).orderBy("orden").collect()]
    if changes[-1:] != [(lo, hi, sector)]:
        changes.append((lo, hi, sector))
        row = spark.createDataFrame([(len(changes), lo, hi, sector)], "orden int, desde bigint, hasta bigint, cod_sector int")
        store.append(row.coalesce(1), SECTOR_CHANGES)
    companies = read_table(spark, source, "empresa")
    label = f"sector-{len(changes)}-{source_version(spark, source, 'empresa')}"
    if store.committed_path("empresa", label) is None:
        store.publish(companies.withColumn("cod_sector", sector_after(changes)), "empresa", label=label)
    return companies.select("cod_empresa", sector_after(changes[:-1]).alias("cod_sector_anterior"), sector_after(changes).alias("cod_sector"))
