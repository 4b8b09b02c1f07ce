"""Validation jobs over every business table.

Each job returns the violations of one kind of constraint across all
tables as a single DataFrame: per table, one aggregate pass (partial
aggregation before the shuffle), and the per-table results are unioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablero.functions.ids import rut_check_digit
from tablero.functions.numbers import digit_count
from tablero.operators.writes import TableStore
from tablero.plans.quality.rules import FOREIGN_KEYS, NATIONAL_IDS, PRIMARY_KEYS, REQUIRED, ROW_RULES, SIZE_LIMITS
from tablero.sources.tables import TABLES, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def as_text(col: str, dtype: T.DataType) -> Column:
    """Value as text: dates YYYY-MM-DD, timestamps with microseconds, others as Spark prints them."""
    c = F.col(col)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def key_text(df: DataFrame, cols: tuple[str, ...], null_as: str | None = "NULL") -> Column:
    """Key parts as text joined by '|'."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    parts = [as_text(c, types[c]) for c in cols]
    if null_as is not None:
        parts = [F.coalesce(p, F.lit(null_as)) for p in parts]
    return F.concat_ws("|", *parts)


# --------------------------------------------------------------------------
# primary_key_violations


def primary_key_violations_from(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that occur in several rows or have a null part, per table."""
    frames = []
    for name, keys in PRIMARY_KEYS.items():
        df = tables[name]
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("filas"), F.max(any_null.cast("int")).alias("_null"))
        bad = per_key.filter((F.col("filas") > 1) | (F.col("_null") == 1))
        frames.append(bad.select(F.lit(name).alias("tabla"), key_text(per_key, keys).alias("clave"), "filas"))
    return _union(frames)


def _all_tables(spark: SparkSession, source: str, names=TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, source, n) for n in names}


def primary_key_violations(spark, source) -> DataFrame:
    """Duplicate or null primary keys in every table."""
    return primary_key_violations_from(_all_tables(spark, source, tuple(PRIMARY_KEYS)))


# --------------------------------------------------------------------------
# foreign_key_orphans


def foreign_key_orphans_from(tables: dict[str, DataFrame]) -> DataFrame:
    """Child values with no parent row, per declared relation; values with a null part pass."""
    frames = []
    for child, ccols, parent, pcols, domain in FOREIGN_KEYS:
        cdf = tables[child].select(*ccols).dropna()
        values = cdf.groupBy(*ccols).agg(F.count(F.lit(1)).alias("filas"))
        pdf = tables[parent]
        if domain is not None:
            pdf = pdf.filter(F.col("dominio") == domain)
        keys = pdf.select(*[F.col(p).alias(f"_k{i}") for i, p in enumerate(pcols)]).dropDuplicates()
        cond = reduce(lambda a, b: a & b, [values[c] == keys[f"_k{i}"] for i, c in enumerate(ccols)])
        orphans = values.join(keys, cond, "left_anti")
        relation = f"{child}.{','.join(ccols)}>{parent}"
        frames.append(orphans.select(F.lit(relation).alias("relacion"), key_text(values, ccols).alias("valor"), "filas"))
    return _union(frames)


def foreign_key_orphans(spark, source) -> DataFrame:
    """Orphan references for every declared relation."""
    names = sorted({r[0] for r in FOREIGN_KEYS} | {r[2] for r in FOREIGN_KEYS})
    return foreign_key_orphans_from(_all_tables(spark, source, tuple(names)))


# --------------------------------------------------------------------------
# not_null_violations, condition_violations, type_fit_violations


def not_null_violations_from(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts of required columns, one aggregate per table."""
    frames = []
    for name, cols in REQUIRED.items():
        counts = tables[name].agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in cols])
        rows = F.explode(F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).alias("filas_nulas")) for c in cols]))
        frames.append(counts.select(F.lit(name).alias("tabla"), rows.alias("_r")).select("tabla", "_r.*"))
    return _union(frames).filter(F.col("filas_nulas") > 0)


def not_null_violations(spark, source) -> DataFrame:
    """Missing values in required columns."""
    return not_null_violations_from(_all_tables(spark, source, tuple(REQUIRED)))


def condition_violations_from(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each row rule (a null condition passes), one aggregate per table."""
    by_table: dict[str, list[str]] = {}
    for rule, (table, _) in ROW_RULES.items():
        by_table.setdefault(table, []).append(rule)
    frames = []
    for table, rules in by_table.items():
        counts = tables[table].agg(
            *[F.count(F.when(~F.expr(ROW_RULES[r][1]), F.lit(1))).alias(r) for r in rules]
        )
        rows = F.explode(F.array(*[F.struct(F.lit(r).alias("regla"), F.col(r).alias("filas")) for r in rules]))
        frames.append(counts.select(rows.alias("_r")).select("_r.regla", F.lit(table).alias("tabla"), "_r.filas"))
    return _union(frames).filter(F.col("filas") > 0)


def condition_violations(spark, source) -> DataFrame:
    """Rows breaking business rules."""
    return condition_violations_from(_all_tables(spark, source, tuple({t for t, _ in ROW_RULES.values()})))


def type_fit_violations_from(tables: dict[str, DataFrame]) -> DataFrame:
    """Values longer (code points) or wider (digits) than the declared size."""
    by_table: dict[str, list[tuple[str, str, int]]] = {}
    for (table, col), (kind, limit) in SIZE_LIMITS.items():
        by_table.setdefault(table, []).append((col, kind, limit))
    frames = []
    for table, cols in by_table.items():
        aggs = []
        for col, kind, limit in cols:
            size = F.length(col) if kind == "chars" else digit_count(col)
            over = F.when(size > limit, size)
            aggs += [F.count(over).alias(f"{col}__n"), F.max(over).alias(f"{col}__max")]
        counts = tables[table].agg(*aggs)
        rows = F.explode(F.array(*[
            F.struct(F.lit(col).alias("columna"), F.lit(limit).alias("limite"),
                     F.col(f"{col}__n").alias("filas"), F.col(f"{col}__max").cast("int").alias("max_visto"))
            for col, _, limit in cols
        ]))
        frames.append(counts.select(F.lit(table).alias("tabla"), rows.alias("_r")).select("tabla", "_r.*"))
    return _union(frames).filter(F.col("filas") > 0)


def type_fit_violations(spark, source) -> DataFrame:
    """Values that do not fit the declared column sizes."""
    return type_fit_violations_from(_all_tables(spark, source, tuple({t for t, _ in SIZE_LIMITS})))


# --------------------------------------------------------------------------
# national_id_check


def national_id_check_from(tables: dict[str, DataFrame]) -> DataFrame:
    """National ids whose stored check character is missing or disagrees with modulo 11."""
    frames = []
    for table, (num, dv) in NATIONAL_IDS.items():
        rows = tables[table].select(
            F.lit(table).alias("tabla"), F.col(num).alias("numero"),
            F.col(dv).alias("dv_registrado"), rut_check_digit(num).alias("dv_calculado"),
        )
        stored = F.upper(F.trim("dv_registrado"))
        frames.append(rows.filter(F.col("dv_registrado").isNull() | (stored != F.col("dv_calculado"))))
    return _union(frames)


def national_id_check(spark, source) -> DataFrame:
    """Wrong or missing national id check characters."""
    return national_id_check_from(_all_tables(spark, source, tuple(NATIONAL_IDS)))


# --------------------------------------------------------------------------
# exact_duplicate_rows, table_profile


def exact_duplicate_rows_from(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeats per table (nulls in a column compare equal)."""
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        stats = groups.agg(F.sum("_n").alias("filas"), F.count(F.lit(1)).alias("distintas"))
        frames.append(stats.select(
            F.lit(name).alias("tabla"), F.coalesce("filas", F.lit(0)).cast("bigint").alias("filas"),
            F.col("distintas").cast("bigint"),
            (F.coalesce("filas", F.lit(0)) - F.col("distintas")).cast("bigint").alias("repetidas"),
        ))
    return _union(frames)


def exact_duplicate_rows(spark, source) -> DataFrame:
    """Exact repeated rows per table."""
    return exact_duplicate_rows_from(_all_tables(spark, source))


def table_profile_from(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, exact distinct count, minimum and maximum of every column of every table.

    Each column is read alone and grouped by its values, which are few or
    narrow; everything follows from the groups.  Minimum and maximum are taken
    in the column's own type, then printed.
    """
    frames = []
    for name, df in tables.items():
        for field in df.schema.fields:
            values = df.groupBy(F.col(field.name).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
            total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
            stats = values.agg(
                total("_n").alias("filas"), total(F.when(F.col("_v").isNull(), F.col("_n"))).alias("nulos"),
                F.count("_v").alias("distintos"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
            )
            frames.append(stats.select(
                F.lit(name).alias("tabla"), F.lit(field.name).alias("columna"), "filas", "nulos", "distintos",
                as_text("_min", field.dataType).alias("minimo"), as_text("_max", field.dataType).alias("maximo"),
            ))
    return _union(frames)


def table_profile(spark, source, store: TableStore | None = None) -> DataFrame:
    """Profile every table and store the profile as statistics beside the derived tables."""
    profile = table_profile_from(_all_tables(spark, source))
    store = store or TableStore.for_source(spark, source)
    return store.read("perfil_tablas", store.publish(profile, "perfil_tablas"))
