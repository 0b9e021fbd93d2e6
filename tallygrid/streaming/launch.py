"""Entry points for running the streaming jobs on file sources."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.periods import report_window
from tallygrid.sheets.grid import filled_cells
from tallygrid.sources.csv_exports import stream_exports
from tallygrid.sources.schemas import (
    BOOKINGS,
    CHECKOUTS,
    GIFTS,
    MOVEMENTS,
    REPORT_ROWS,
    SHEET_CELLS,
)
from tallygrid.sources.tables import Tables, read_stream
from tallygrid.streaming.checkouts import (
    CheckoutDedup,
    FailedPaymentAlerts,
    PayerLifecycle,
)
from tallygrid.streaming.diamond_matching import DiamondMatching
from tallygrid.streaming.export_ingest import ExportIngest
from tallygrid.streaming.gifts import CurrentCrowns, GiftSessions
from tallygrid.streaming.revenue import LiveRevenueReport
from tallygrid.streaming.sheet_updates import SheetUpdates


def follow(
    spark: SparkSession,
    job: str,
    data_dir: str,
    output: str,
    report_date: date,
    every: str | None = None,
) -> DataFrame:
    """Run a streaming job on new files in the table directories, until caught up or at trigger interval ``every``."""
    tables = Tables.from_parquet(spark, data_dir)
    revenue_report_factory = partial(
        LiveRevenueReport, tables=tables, window=report_window(report_date)
    )
    job_registry = {
        "revenue_report": (revenue_report_factory, CHECKOUTS, MOVEMENTS),
        "payer_lifecycle": (PayerLifecycle, CHECKOUTS),
        "store_dedup": (CheckoutDedup, CHECKOUTS),
        "failed_payment_alerts": (FailedPaymentAlerts, CHECKOUTS),
        "diamond_matching": (DiamondMatching, CHECKOUTS, BOOKINGS),
        "current_crown": (CurrentCrowns, GIFTS),
        "gift_sessions": (GiftSessions, GIFTS),
        "sheet_updates": (
            lambda *args: SheetUpdates(*args, filled_cells(tables[SHEET_CELLS])),
            REPORT_ROWS,
        ),
    }
    if job not in job_registry:
        raise ValueError(
            f"no streaming job {job!r}; choose from {', '.join(job_registry)}"
        )
    job_factory, *input_tables = job_registry[job]
    stream_job = job_factory(spark, output)
    streams = [
        read_stream(spark, f"{data_dir}/{table}.parquet", table)
        for table in input_tables
    ]
    stream_job.start(*streams, every=every).awaitTermination()
    return stream_job.read()


def ingest_exports(spark: SparkSession, export_dir: str, output: str) -> DataFrame:
    """Ingest new CSV exports of the checkout ledger and return the control totals."""
    job = ExportIngest(spark, output)
    job.catch_up(stream_exports(spark, export_dir, CHECKOUTS))
    return job.control_totals()
