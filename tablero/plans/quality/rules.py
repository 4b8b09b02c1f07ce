"""Constraints the source systems declare for the business tables.

Parquet cannot enforce keys, references, required columns, row rules or
column sizes, so they are listed here and checked by the jobs in
``checks``.  Each list is data: adding a constraint needs no new code.
"""

from __future__ import annotations

# Primary keys, single or composite.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "referencia": ("dominio", "codigo"),
    "empresa": ("cod_empresa",),
    "profesional": ("id_profesional",),
    "asesoria": ("id_profesional", "cod_empresa", "inicio_asesoria"),
    "trabajador": ("numrut",),
    "tickets_concierto": ("nro_ticket",),
    "est_civil": ("numrut_t", "id_estcivil_est"),
    "asignacion_familiar": ("numrut_carga",),
    "cliente": ("numrut",),
    "factura": ("numfactura",),
    "ejemplar": ("libroid", "ejemplarid"),
    "prestamo": ("prestamoid",),
}

# Foreign keys: (child table, child columns, parent table, parent columns,
# code-table domain or None).
FOREIGN_KEYS: tuple[tuple[str, tuple[str, ...], str, tuple[str, ...], str | None], ...] = (
    ("asesoria", ("id_profesional",), "profesional", ("id_profesional",), None),
    ("asesoria", ("cod_empresa",), "empresa", ("cod_empresa",), None),
    ("profesional", ("numrun_sup",), "profesional", ("numrun_prof",), None),
    ("tickets_concierto", ("numrut_t",), "trabajador", ("numrut",), None),
    ("est_civil", ("numrut_t",), "trabajador", ("numrut",), None),
    ("asignacion_familiar", ("numrut_t",), "trabajador", ("numrut",), None),
    ("prestamo", ("libroid", "ejemplarid"), "ejemplar", ("libroid", "ejemplarid"), None),
    ("profesional", ("cod_profesion",), "referencia", ("codigo",), "profesion"),
    ("profesional", ("cod_tpcontrato",), "referencia", ("codigo",), "tipo_contrato"),
    ("profesional", ("cod_isapre",), "referencia", ("codigo",), "isapre"),
    ("trabajador", ("cod_isapre",), "referencia", ("codigo",), "isapre"),
    ("empresa", ("cod_sector",), "referencia", ("codigo",), "sector"),
    ("trabajador", ("id_ciudad",), "referencia", ("codigo",), "ciudad"),
    ("prestamo", ("carreraid",), "referencia", ("codigo",), "carrera"),
)

# Columns the source declares required but the loaded tables leave empty.
REQUIRED: dict[str, tuple[str, ...]] = {
    "asesoria": ("honorario", "fin_asesoria"),
    "empresa": ("cod_comuna", "cod_sector"),
    "profesional": ("apmaterno",),
    "trabajador": ("fecing", "sueldo_base", "id_escolaridad_t", "cod_afp", "cod_isapre"),
    "cliente": ("direccion", "fecha_nacimiento", "fecha_inscripcion"),
}

# Row rules: name -> (table, SQL condition that must hold).  A condition
# that evaluates to null (a null operand) passes, as in a CHECK constraint.
ROW_RULES: dict[str, tuple[str, str]] = {
    "fin_despues_inicio": ("asesoria", "fin_asesoria >= inicio_asesoria"),
    "honorario_no_negativo": ("asesoria", "honorario >= 0"),
    "estado_valido": ("cliente", "estado IN ('A', 'B', 'I')"),
    "saldo_dentro_credito": ("cliente", "saldo <= credito"),
    "nacimiento_antes_ingreso": ("trabajador", "fecnac < fecing"),
    "total_cuadra": ("factura", "total = neto + iva"),
    "monto_positivo": ("tickets_concierto", "monto_ticket > 0"),
    "devolucion_despues_inicio": ("prestamo", "fecha_entrega >= fecha_inicio"),
}

# Declared sizes: (table, column) -> ("chars" or "digits", limit).
SIZE_LIMITS: dict[tuple[str, str], tuple[str, int]] = {
    ("empresa", "nombre_empresa"): ("chars", 40),
    ("profesional", "appaterno"): ("chars", 15),
    ("profesional", "apmaterno"): ("chars", 15),
    ("profesional", "nombre"): ("chars", 20),
    ("profesional", "sueldo"): ("digits", 8),
    ("trabajador", "appaterno"): ("chars", 20),
    ("trabajador", "apmaterno"): ("chars", 20),
    ("trabajador", "nombre"): ("chars", 25),
    ("trabajador", "direccion"): ("chars", 35),
    ("trabajador", "sueldo_base"): ("digits", 7),
    ("cliente", "pnombre"): ("chars", 50),
    ("cliente", "direccion"): ("chars", 50),
    ("cliente", "correo"): ("chars", 20),
    ("cliente", "credito"): ("digits", 7),
    ("cliente", "saldo"): ("digits", 7),
}

# National ids stored as (number column, check character column).
NATIONAL_IDS: dict[str, tuple[str, str]] = {
    "empresa": ("rut_empresa", "dv_empresa"),
    "profesional": ("numrun_prof", "dvrun_prof"),
    "trabajador": ("numrut", "dvrut"),
    "asignacion_familiar": ("numrut_carga", "dvrut_carga"),
    "cliente": ("numrut", "dvrut"),
}
