"""Retail and store-card reports over invoices (factura) and customers (cliente)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.dates import as_date, in_range, spanish_day_month, whole_years, year_bounds
from tablero.functions.ids import rut_text, written_rut_number
from tablero.functions.numbers import exact, group_thousands, peso_text, ratio_round_to_long, round_to_long
from tablero.functions.text import NO_EMAIL, capitalize_words, email_domain
from tablero.operators.codes import CodeTable
from tablero.operators.numbering import number_rows
from tablero.operators.writes import TableStore
from tablero.sources.tables import read_table

# Payment methods by codpago; any other code, or none, is a cheque.
PAYMENT_LABELS = {1: "EFECTIVO", 2: "TARJETA DEBITO", 3: "TARJETA CREDITO"}
CHEQUE = "CHEQUE"


def payment_label(code: str = "codpago"):
    label = F.lit(CHEQUE)
    for k, v in sorted(PAYMENT_LABELS.items(), reverse=True):
        label = F.when(F.col(code) == k, F.lit(v)).otherwise(label)
    return label


# --------------------------------------------------------------------------
# invoice_analysis


def invoice_analysis_from(factura: DataFrame, as_of=None) -> DataFrame:
    """Last year's invoices with Spanish date, padded customer id, peso amounts, band and payment label."""
    as_of = as_date(as_of)
    start, end = year_bounds(as_of.year - 1)
    rows = factura.filter(in_range("fecha", start, end))
    total = F.col("total")
    band = (
        F.when((total >= 0) & (total <= 50_000), F.lit("Bajo"))
        .when((total >= 50_001) & (total <= 100_000), F.lit("Medio"))
        .otherwise(F.lit("Alto"))
    )
    rows = rows.select(
        "numfactura", "fecha", "neto",
        spanish_day_month("fecha").alias("fecha_emision"),
        F.year("fecha").alias("anio"),
        F.lpad("rutcliente", 10, "0").alias("rut_cliente"),
        peso_text("neto").alias("neto_txt"),
        peso_text("iva").alias("iva_txt"),
        peso_text("total").alias("total_txt"),
        band.alias("categoria"),
        payment_label().alias("forma_pago"),
    )
    order = [F.col("fecha").desc(), F.col("neto").desc(), F.col("numfactura").asc()]
    numbered = number_rows(rows, order, "orden")
    return numbered.select(
        "numfactura", "fecha_emision", "anio", "rut_cliente", "neto_txt", "iva_txt", "total_txt",
        "categoria", "forma_pago", F.col("orden").cast("int"),
    )


def invoice_analysis(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Previous year's invoices classified and formatted."""
    return invoice_analysis_from(read_table(spark, source, "factura"), as_of)


# --------------------------------------------------------------------------
# customer_credit


def customer_credit_from(cliente: DataFrame) -> DataFrame:
    """Active customers with credit: padded id, contact fallbacks, standing and e-mail domain."""
    rows = cliente.filter((F.col("estado") == "A") & (F.col("credito") > 0))
    saldo, credito = exact("saldo", "decimal(20,0)"), exact("credito", "decimal(20,0)")
    good = saldo * 2 < credito
    regular = saldo * 10 <= credito * 8
    standing = (
        F.when(good, F.concat(F.lit("Bueno ( $"), group_thousands(F.col("credito") - F.col("saldo")), F.lit(")")))
        .when(regular, F.concat(F.lit("Regular ( $"), group_thousands("saldo"), F.lit(")")))
        .otherwise(F.lit("Critico"))
    )
    return rows.select(
        "numrut",
        F.lpad(F.concat(F.col("numrut").cast("string"), F.lit("-"), F.col("dvrut")), 12, "*").alias("rut"),
        capitalize_words(F.concat_ws(" ", "pnombre", "appaterno")).alias("nombre"),
        F.coalesce(F.col("telefono").cast("string"), F.lit("Sin teléfono")).alias("telefono"),
        F.coalesce(F.col("codcomuna").cast("string"), F.lit("Sin comuna")).alias("comuna"),
        "estado",
        standing.alias("estado_credito"),
        email_domain("correo").alias("dominio"),
    )


def customer_credit(spark, source) -> DataFrame:
    """Credit standing of active customers."""
    return customer_credit_from(read_table(spark, source, "cliente"))


# --------------------------------------------------------------------------
# income_bands


def parse_grouped_number(text: str) -> int:
    """Whole number written with optional '.' thousands separators."""
    digits = text.replace(".", "").strip()
    if not digits.isdigit():
        raise ValueError(f"not a whole number with thousands dots: {text!r}")
    return int(digits)


def income_bands_from(cliente: DataFrame, min_txt: str = "100.000", max_txt: str = "900.000") -> DataFrame:
    """Customers with a mobile and income within the bounds, in four income bands."""
    low, high = parse_grouped_number(min_txt), parse_grouped_number(max_txt)
    rows = cliente.filter(F.col("celular").isNotNull() & F.col("renta").between(low, high))
    renta = F.col("renta")
    band = (
        F.when(renta > 500_000, F.lit(1))
        .when(renta.between(400_000, 500_000), F.lit(2))
        .when(renta.between(200_000, 399_999), F.lit(3))
        .otherwise(F.lit(4))
    )
    return rows.select(
        "numrut",
        rut_text("numrut", "dvrut", upper=True).alias("rut"),
        capitalize_words(F.concat_ws(" ", "pnombre", "appaterno", "apmaterno")).alias("nombre"),
        capitalize_words("direccion").alias("direccion"),
        "renta",
        band.cast("int").alias("tramo"),
    )


def income_bands(spark, source, min_txt: str = "100.000", max_txt: str = "900.000") -> DataFrame:
    """Income bands of customers with a mobile phone."""
    return income_bands_from(read_table(spark, source, "cliente"), min_txt, max_txt)


# --------------------------------------------------------------------------
# recent_customers


def recent_customers_from(cliente: DataFrame, referencia: DataFrame) -> DataFrame:
    """Salaried accountants and sellers who signed up after the rounded mean sign-up year.

    The mean year over all customers is a scalar subquery, planned by
    Spark as a one-row aggregate evaluated once.
    """
    years = cliente.agg(ratio_round_to_long(F.sum(F.year("fecha_inscripcion")), F.count(F.lit(1))).alias("a"))
    mean_year = years.scalar()
    ref = referencia.select("dominio", "codigo", "descripcion")
    kinds = ref.filter((F.col("dominio") == "tipo_cliente") & (F.upper(F.trim("descripcion")) == "TRABAJADORES DEPENDIENTES"))
    jobs = ref.filter(
        (F.col("dominio") == "profesion_oficio") & F.upper(F.trim("descripcion")).isin("CONTADOR", "VENDEDOR")
    ).select(F.col("codigo").alias("_prof"), F.upper("descripcion").alias("profesion"))
    rows = cliente.join(F.broadcast(kinds.select("codigo")), F.col("cod_tipo_cliente") == F.col("codigo"), "left_semi")
    rows = rows.join(F.broadcast(jobs), F.col("cod_prof_ofic") == F.col("_prof"), "inner")
    rows = rows.filter(F.year("fecha_inscripcion") > mean_year)
    return rows.select(
        "numrut",
        rut_text("numrut", "dvrut").alias("rut"),
        capitalize_words(F.concat_ws(" ", "pnombre", "snombre", "appaterno", "apmaterno")).alias("nombre"),
        "profesion",
        F.date_format("fecha_inscripcion", "dd-MM-yyyy").alias("fecha_inscripcion_txt"),
        "direccion",
    )


def recent_customers(spark, source) -> DataFrame:
    """Recently signed-up salaried accountants and sellers."""
    return recent_customers_from(read_table(spark, source, "cliente"), read_table(spark, source, "referencia"))


# --------------------------------------------------------------------------
# credit_increase


def credit_increase_from(cliente: DataFrame, codes: CodeTable, as_of=None) -> DataFrame:
    """Cards whose available credit reaches the largest among cards requested last year."""
    as_of = as_date(as_of)
    start, end = year_bounds(as_of.year - 1)
    top = cliente.filter(in_range("fecha_solic_tarjeta", start, end)).agg(F.max("cupo_disp_compra")).scalar()
    rows = cliente.filter(F.col("nro_tarjeta").isNotNull() & (F.col("cupo_disp_compra") >= top))
    rows = codes.describe(rows, "cod_tipo_cliente", "tipo_cliente", description="tipo_cliente")
    return rows.select(
        "nro_tarjeta", "numrut",
        rut_text("numrut", "dvrut").alias("rut"),
        whole_years("fecha_nacimiento", as_of).alias("edad"),
        F.col("cupo_disp_compra").alias("cupo"),
        "tipo_cliente",
    )


def credit_increase(spark, source, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Store the credit-increase report (replacing earlier runs) and read it back."""
    report = credit_increase_from(read_table(spark, source, "cliente"), CodeTable(read_table(spark, source, "referencia")), as_of)
    store = store or TableStore.for_source(spark, source)
    return store.read("aumento_credito", store.publish(report, "aumento_credito", label=f"asof-{as_date(as_of).isoformat()}"))


# --------------------------------------------------------------------------
# customer_email_domains, invoice_amount_check, invoice_payment_mix


def customer_email_domains_from(cliente: DataFrame) -> DataFrame:
    """Customers and active customers per upper-cased e-mail domain."""
    rows = cliente.select(email_domain("correo", NO_EMAIL, trim=True).alias("dominio"), "estado")
    return rows.groupBy("dominio").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.count(F.when(F.col("estado") == "A", F.lit(1))).alias("activos"),
    )


def customer_email_domains(spark, source) -> DataFrame:
    """Customers per e-mail domain."""
    return customer_email_domains_from(read_table(spark, source, "cliente"))


def invoice_amount_check_from(factura: DataFrame, rate: str | Decimal = "0.19") -> DataFrame:
    """Invoices whose tax or total disagrees with the net amount."""
    expected_tax = round_to_long(exact("neto") * F.lit(Decimal(str(rate))))
    rows = factura.select("numfactura", "neto", "iva", "total", expected_tax.alias("iva_esperado"))
    tax_wrong = F.col("iva") != F.col("iva_esperado")
    total_wrong = F.col("total").isNull() | (F.col("total") != F.col("neto") + F.col("iva"))
    reason = (
        F.when(tax_wrong & total_wrong, F.lit("AMBOS"))
        .when(tax_wrong, F.lit("IVA"))
        .when(total_wrong, F.lit("TOTAL"))
    )
    rows = rows.select(
        "numfactura", "neto", "iva", "total", "iva_esperado",
        (F.col("neto") + F.col("iva_esperado")).alias("total_esperado"),
        reason.alias("motivo"),
    )
    return rows.filter(F.col("motivo").isNotNull())


def invoice_amount_check(spark, source, rate: str = "0.19") -> DataFrame:
    """Invoices with inconsistent tax or total."""
    return invoice_amount_check_from(read_table(spark, source, "factura"), rate)


# Column suffixes of the payment-mix report, by payment label.
MIX_SUFFIX = {"EFECTIVO": "efectivo", "TARJETA DEBITO": "debito", "TARJETA CREDITO": "credito", CHEQUE: "cheque"}


def invoice_payment_mix_from(factura: DataFrame) -> DataFrame:
    """Per year: invoice count and total per payment method, side by side."""
    rows = factura.select(F.year("fecha").alias("anio"), payment_label().alias("_m"), F.coalesce("total", F.lit(0)).alias("_t"))
    aggs = []
    for label, suffix in MIX_SUFFIX.items():
        hit = F.col("_m") == label
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"n_{suffix}"))
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("_t"))), F.lit(0)).cast("bigint").alias(f"monto_{suffix}"))
    aggs += [F.count(F.lit(1)).alias("n_total"), F.sum("_t").cast("bigint").alias("monto_total")]
    return rows.groupBy("anio").agg(*aggs).withColumn("anio", F.col("anio").cast("int"))


def invoice_payment_mix(spark, source) -> DataFrame:
    """Yearly invoice mix by payment method."""
    return invoice_payment_mix_from(read_table(spark, source, "factura"))


# --------------------------------------------------------------------------
# customer_invoice_history


def customer_invoice_history_from(factura: DataFrame, cliente: DataFrame) -> DataFrame:
    """Per customer and invoice state: invoices, billed total, first and last date.

    Invoices spell the customer's id in several ways: with or without dots and
    dash.  Its digits before the check character are compared.  Invoices that
    match no customer are counted under a null id.
    """
    # Summed per number first: a customer with many invoices joins as one row per state.
    sums = factura.groupBy(written_rut_number("rutcliente").alias("_number"), "estado").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total").alias("_total"), F.min("fecha").alias("_first"), F.max("fecha").alias("_last")
    )
    known = cliente.select("numrut").distinct()
    return sums.join(known, F.col("_number") == F.col("numrut"), "left").groupBy("numrut", "estado").agg(
        F.sum("_n").alias("nro_facturas"), F.coalesce(F.sum("_total"), F.lit(0)).alias("total_facturado"),
        F.min("_first").alias("primera_fecha"), F.max("_last").alias("ultima_fecha"),
    )


def customer_invoice_history(spark: SparkSession, source: str) -> DataFrame:
    """Invoices of each customer by state."""
    return customer_invoice_history_from(read_table(spark, source, "factura"), read_table(spark, source, "cliente"))
