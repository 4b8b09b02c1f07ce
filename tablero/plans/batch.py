"""Run every report for one run date, storing each result, resumable after a stop.

Each finished report is published under a label that names the run date and the
state of the source's files.  A rerun skips what is stored under that label, so
it runs only what a stopped run left open, or everything once the source has
changed.  What several reports start from is worked out once a run.  The summary
has one row per report with its location and row count.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tablero.functions.dates import as_date
from tablero.operators.dedup import loads_by_job
from tablero.operators.writes import TableStore
from tablero.plans.consulting import reports as consulting
from tablero.plans.library import reports as library
from tablero.plans.library import risk
from tablero.plans.payroll import monthly
from tablero.plans.payroll import reports as payroll
from tablero.plans.property import reports as properties
from tablero.plans.retail import products, receivables
from tablero.plans.retail import reports as retail
from tablero.sources.tables import SCHEMAS, read_table, source_version

# Reports that run at once; most are too small to fill a cluster alone.
AT_ONCE = 4

REPORTS: tuple[Callable[..., DataFrame], ...] = (
    payroll.cashier_sales, payroll.worker_roster, payroll.worker_bonuses, payroll.worker_tenure_band, payroll.ticket_bonus_listing,
    payroll.education_raise, payroll.salary_by_category, payroll.current_marital_status, payroll.employees_by_branch,
    monthly.branch_payroll_summary, monthly.seller_monthly_pay,
    consulting.cross_sector_consultants, consulting.monthly_fees, consulting.fees_and_salary, consulting.company_tiers,
    consulting.pay_statement, consulting.consultant_sector_matrix, consulting.consultant_year_summary, consulting.fees_by_sector_month,
    consulting.monthly_allocation_detail, consulting.company_year_activity, consulting.fee_revisions_by_closing,
    retail.invoice_analysis, retail.customer_credit, retail.income_bands, retail.recent_customers, retail.credit_increase,
    retail.invoice_payment_mix, retail.customer_invoice_history, receivables.receivables_aging, products.product_stock,
    properties.rent_by_type, properties.rented_property_summary, properties.property_occupancy_by_month,
    library.staff_loan_activity, library.stock_control, library.late_fines, library.overdue_open_loans, risk.late_return_risk,
)


# Steps that several reports start from, or one report many times, and their tables.
COMMON_STEPS: tuple[tuple[Callable[[DataFrame], DataFrame], str], ...] = (
    (loads_by_job, "asesoria"), (monthly.pay_by_month, "haberes_descuentos"), (risk.loans_by_id, "prestamo"),
)


@contextmanager
def common_steps_kept(spark: SparkSession, source: str) -> Iterator[None]:
    """Keep the common steps on the executors' disks, from their first use until the block ends.

    Spark reads them from there wherever a report has the same step, so that each
    table is shuffled for it once and not once a report.
    """
    steps = [step(read_table(spark, source, table)) for step, table in COMMON_STEPS]
    steps = [df for df in steps if df.storageLevel == StorageLevel.NONE]  # others are the caller's to drop
    try:
        for df in steps:
            df.persist(StorageLevel.DISK_ONLY)
        yield
    finally:
        for df in steps:
            df.unpersist()


def report_batch_run(spark: SparkSession, source: str, as_of=None, store: TableStore | None = None,
                     reports: Sequence[Callable[..., DataFrame]] = REPORTS) -> DataFrame:
    """Run ``reports`` for ``as_of``, skipping those already stored for that date and the source's present files."""
    as_of = as_date(as_of)
    store = store or TableStore.for_source(spark, source)
    label = f"corrida-{as_of.isoformat()}-{source_version(spark, source, *SCHEMAS)}"

    def run(report: Callable[..., DataFrame]) -> tuple:
        table = f"lote/{report.__name__}"
        path, state = store.committed_path(table, label), "reutilizado"
        if path is None:
            dated = {"as_of": as_of} if "as_of" in inspect.signature(report).parameters else {}
            path, state = store.publish(report(spark, source, **dated), table, label=label), "ejecutado"
        return report.__name__, as_of, path, store.read(table, path).count(), state

    with common_steps_kept(spark, source), ThreadPoolExecutor(AT_ONCE) as pool:
        summary = list(pool.map(run, reports))
    return spark.createDataFrame(summary, "reporte string, fecha_corrida date, ruta string, filas bigint, estado string")
