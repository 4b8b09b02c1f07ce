"""The published snapshot against one that drops rows by rounds until nothing changes."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablero.operators.writes import TableStore
from tablero.plans.quality import snapshot
from tablero.sources.tables import read_table


def by_rounds(spark, source):
    tables = {name: [r.asDict() for r in read_table(spark, source, name).collect()] for name in snapshot.ORDER}

    def failing(kept):
        out = {name: set() for name in tables}
        for child, columns, parent, keys, domain in snapshot.RELATIONS:
            known = {tuple(tables[parent][i][k] for k in keys) for i in kept[parent] if domain is None or tables[parent][i]["dominio"] == domain}
            values = {i: tuple(tables[child][i][c] for c in columns) for i in kept[child]}
            out[child] |= {i for i, value in values.items() if None not in value and value not in known}
        return out

    kept = {name: set(range(len(rows))) for name, rows in tables.items()}
    orphans = failing(kept)
    lost = orphans
    while any(lost.values()):
        kept = {name: rows - lost[name] for name, rows in kept.items()}
        lost = failing(kept)
    return {(n, len(rows), len(orphans[n]), len(rows) - len(orphans[n]) - len(kept[n]), len(kept[n])) for n, rows in tables.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_counts(spark, data_root, tmp_path, scale):
    source, store = f"{data_root}/{scale}", TableStore(spark, str(tmp_path))
    assert {tuple(r) for r in snapshot.consistent_snapshot(spark, source, store).collect()} == by_rounds(spark, source)


def test_chains_loops_and_a_second_run(spark, sf0001, tmp_path):
    """Made-up supervisors: a chain that hangs on nobody goes whole, a loop stays; the snapshot itself is sound."""
    source, store = f"{tmp_path}/source", TableStore(spark, f"{tmp_path}/store")
    people = read_table(spark, sf0001, "profesional").where("cod_profesion is not null").limit(30)
    place = F.row_number().over(Window.orderBy("id_profesional"))
    people = people.withColumn("numrun_prof", place.cast("bigint"))
    boss = F.when(F.col("numrun_prof") == 1, 99).when(F.col("numrun_prof") == 20, 30).when(F.col("numrun_prof") <= 30, F.col("numrun_prof") - 1)
    for name in snapshot.ORDER:
        if name != "profesional":
            read_table(spark, sf0001, name).write.parquet(f"{source}/{name}.parquet")
    people.withColumn("numrun_sup", boss.cast("bigint")).write.parquet(f"{source}/profesional.parquet")
    rows = {r.tabla: r for r in snapshot.consistent_snapshot(spark, source, store).collect()}
    assert {tuple(r) for r in rows.values()} == by_rounds(spark, source)
    left = {r.numrun_prof for r in snapshot.read_snapshot(store, "profesional").collect()}
    assert left <= set(range(20, 31)) and 1 <= rows["profesional"].huerfanas
    for name in snapshot.ORDER:
        snapshot.read_snapshot(store, name).write.parquet(f"{tmp_path}/again/{name}.parquet")
    again = snapshot.consistent_snapshot(spark, f"{tmp_path}/again", TableStore(spark, f"{tmp_path}/other")).collect()
    assert all(r.filas == r.publicadas for r in again)
