"""Declared schemas of the raw business tables and their readers.

Each table is one Parquet dataset named ``<table>.parquet`` under a source
folder.  Readers apply the declared schema, so a file that drifts from it
fails at read time instead of producing silently wrong reports, and Spark
never has to infer types.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    # Shared code lists and bands, one row per (dominio, codigo).
    "referencia": _schema(
        ("dominio", _S), ("codigo", _I), ("descripcion", _S),
        ("porcentaje", T.DecimalType(5, 2)),
        ("limite_inferior", _L), ("limite_superior", _L),
    ),
    # Client companies of the consulting business.
    "empresa": _schema(
        ("cod_empresa", _L), ("rut_empresa", _L), ("dv_empresa", _S),
        ("nombre_empresa", _S), ("cod_comuna", _I), ("cod_sector", _I),
        ("iva_declarado", _L), ("fecha_iniciacion_actividades", _D),
    ),
    # Consultants.
    "profesional": _schema(
        ("id_profesional", _L), ("numrun_prof", _L), ("dvrun_prof", _S),
        ("appaterno", _S), ("apmaterno", _S), ("nombre", _S), ("cod_comuna", _I),
        ("cod_profesion", _I), ("cod_estcivil", _I), ("puntaje", _I), ("sueldo", _L),
        ("comision", T.DecimalType(4, 3)), ("cod_afp", _I), ("cod_isapre", _I),
        ("cod_tpcontrato", _I), ("numrun_sup", _L),
    ),
    # Consulting jobs, one row per load of a job.
    "asesoria": _schema(
        ("id_profesional", _L), ("cod_empresa", _L),
        ("honorario", T.DecimalType(38, 10)), ("inicio_asesoria", _D),
        ("fin_asesoria", _D), ("registrado_en", _TS),
    ),
    # Payroll workers.
    "trabajador": _schema(
        ("numrut", _L), ("dvrut", _S), ("appaterno", _S), ("apmaterno", _S),
        ("nombre", _S), ("direccion", _S), ("fonofijo", _S), ("fecnac", _D),
        ("fecing", _D), ("sueldo_base", _L), ("id_ciudad", _I), ("id_categoria_t", _I),
        ("id_escolaridad_t", _I), ("cod_afp", _I), ("cod_isapre", _I), ("id_sucursal", _I),
    ),
    # Concert tickets sold by workers; the sale date arrives as day-first text.
    "tickets_concierto": _schema(
        ("nro_ticket", _L), ("fecha_ticket", _S), ("monto_ticket", _L),
        ("id_cliente", _L), ("numrut_t", _L), ("valor_comision", _L), ("registrado_en", _TS),
    ),
    # Marital-status history of workers.
    "est_civil": _schema(
        ("numrut_t", _L), ("id_estcivil_est", _I), ("fecini_estcivil", _D), ("fecter_estcivil", _D),
    ),
    # Workers' dependants.
    "asignacion_familiar": _schema(
        ("numrut_carga", _L), ("dvrut_carga", _S), ("appaterno_carga", _S),
        ("apmaterno_carga", _S), ("nombre_carga", _S), ("numrut_t", _L),
    ),
    # Retail and store-card customers.
    "cliente": _schema(
        ("numrut", _L), ("dvrut", _S), ("pnombre", _S), ("snombre", _S), ("appaterno", _S),
        ("apmaterno", _S), ("direccion", _S), ("codcomuna", _I), ("telefono", _L),
        ("celular", _L), ("correo", _S), ("estado", _S), ("credito", _L), ("saldo", _L),
        ("renta", _L), ("fecha_nacimiento", _D), ("fecha_inscripcion", _D),
        ("cod_prof_ofic", _I), ("cod_tipo_cliente", _I), ("nro_tarjeta", T.DecimalType(30, 0)),
        ("fecha_solic_tarjeta", _D), ("cupo_disp_compra", _L),
    ),
    # Invoices.
    "factura": _schema(
        ("numfactura", _L), ("rutcliente", _S), ("rutvendedor", _S), ("fecha", _D),
        ("f_vencimiento", _D), ("neto", _L), ("iva", _L), ("total", _L), ("codbanco", _I),
        ("codpago", _I), ("num_docto_pago", _S), ("estado", _S),
    ),
    # Library copies, one row per (libroid, ejemplarid).
    "ejemplar": _schema(
        ("libroid", _L), ("ejemplarid", _L), ("nombre_libro", _S), ("precio", _L),
    ),
    # Library loans.
    "prestamo": _schema(
        ("prestamoid", _L), ("libroid", _L), ("ejemplarid", _L), ("empleadoid", _L),
        ("alumnoid", _L), ("carreraid", _I), ("fecha_inicio", _D), ("fecha_termino", _D),
        ("fecha_entrega", _D),
    ),
}

# Tables that the quality checks cover.
TABLES: tuple[str, ...] = tuple(SCHEMAS)

SCHEMAS |= {
    # Monthly earnings (H) and deductions (D) of workers.
    "haberes_descuentos": _schema(
        ("numrut_t", _L), ("id_sucursal", _I), ("mes_proceso", _I), ("anno_proceso", _I),
        ("tipo_registro", _S), ("sueldo_base", _L), ("comision", _L), ("colacion", _L),
        ("movilizacion", _L), ("prevision", _L), ("salud", _L),
    ),
    # Shop products.
    "producto": _schema(
        ("codproducto", _L), ("descripcion", _S), ("procedencia", _S),
        ("valorcompradolar", T.DecimalType(10, 2)), ("vunitario", _L), ("totalstock", _I),
    ),
    # Properties to let, with the name of their type.
    "propiedad": _schema(
        ("nro_propiedad", _L), ("id_tipo_propiedad", _L), ("desc_tipo_propiedad", _S),
        ("direccion_propiedad", _S), ("superficie", T.DecimalType(9, 2)), ("valor_arriendo", _L),
    ),
    # Rentals of properties.
    "arriendo_propiedad": _schema(
        ("nro_propiedad", _L), ("numrut_cli", _L), ("fecini_arriendo", _D), ("fecter_arriendo", _D),
    ),
}


def table_path(source: str, name: str) -> str:
    """Location of one table under a source folder."""
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, source, n) for n in names]


def source_version(spark: SparkSession, source: str, *names: str) -> str:
    """Short digest of the files of some tables; it changes whenever one of them does."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(source, name))
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()[:12]
