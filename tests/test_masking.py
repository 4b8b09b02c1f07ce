"""Masked copies of the payroll tables."""

import hashlib
import hmac
from collections import Counter

from tablero.operators.writes import TableStore
from tablero.plans.payroll import masking
from tablero.sources.tables import read_table


def test_counts_by_pseudonym(spark, odd, tmp_path):
    secret = "not a real secret " * 5  # longer than a hash block
    store = TableStore(spark, str(tmp_path))
    found = sorted(map(tuple, masking.masked_payroll_copy(spark, odd, secret, store).collect()), key=str)
    name = lambda i: hmac.new(secret.encode(), str(i).encode(), hashlib.sha256).hexdigest()
    rows = lambda table: read_table(spark, odd, table).collect()
    times = [Counter(r.numrut_t for r in rows(t)) for t in ("tickets_concierto", "est_civil", "asignacion_familiar", "haberes_descuentos")]
    wanted = [(name(r.numrut), r.fecnac and r.fecnac.year, r.sueldo_base, r.id_sucursal, *(t[r.numrut] for t in times)) for r in rows("trabajador")]
    assert found == sorted(wanted, key=str)


def test_copies_hold_no_identity(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = {r.persona for r in masking.masked_payroll_copy(spark, sf0001, store=store).collect()}
    other = {r.persona for r in masking.masked_payroll_copy(spark, sf0001, store=store).collect()}
    assert len(first) == len(other) > 0 and not first & other
    folder = store.current_parts(masking.MASKED)[-1]
    ids = {str(r.numrut) for r in read_table(spark, sf0001, "trabajador").collect()}
    for name, (people, dropped) in masking.PEOPLE.items():
        copy, source = spark.read.parquet(f"{folder}/{name}"), read_table(spark, sf0001, name)
        assert copy.count() == source.count() and not set(dropped) & set(copy.columns)
        kept = [c for c in source.columns if c not in (*people, *dropped)]
        assert copy.select(kept).exceptAll(source.select(kept)).count() == 0
        assert not ids & {str(r[0]) for r in copy.select(people[0]).collect()}
