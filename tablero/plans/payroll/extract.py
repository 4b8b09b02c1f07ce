"""Loading the workers' extract of the personnel system into the employee table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablero.operators.typed_writes import Target, load_typed
from tablero.operators.writes import TableStore

EMPLOYEES = "empleado"

# The employee table as the payroll database declares it.
EMPLOYEE_COLUMNS = (
    Target("numrut", "bigint", 10, required=True),
    Target("dvrut", "string", 1, required=True),
    Target("appaterno", "string", 15, required=True),
    Target("apmaterno", "string", 15, required=True),
    Target("nombre", "string", 25, required=True),
    Target("foto", "binary", default=""),
    Target("direccion", "string", 60, required=True),
    Target("fonofijo", "string", 15, required=True),
    Target("celular", "string"),
    Target("fecnac", "date"),
    Target("fecing", "date", required=True),
    Target("sueldo", "int", 7, required=True),
    Target("id_categoria", "int", 1),
    Target("id_sucursal", "int", 3, required=True),
)


def load_workers(lines: DataFrame, store: TableStore) -> DataFrame:
    """Store the extract's lines, in which every value is text, as typed employees.

    Lines that do not fit go to ``empleado_rechazos`` whole, with each column at
    fault and the reason.
    """
    return load_typed(lines, EMPLOYEE_COLUMNS, store, EMPLOYEES)
