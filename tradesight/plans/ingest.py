"""Loading the CRM trade ledger into clean storage partitioned by close month.

Raw rows are read with a fixed schema. Rows whose open time is missing or
later than the close time go to a quarantine table with a reason; good rows
are stored once per ticket. Reruns and restarts rewrite the same months with
the same rows, so the stored table never holds a ticket twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesight import schemas
from tradesight.operators.store import upsert_latest
from tradesight.params import MonthlyScanWindow
from tradesight.session import run_dir
from tradesight.sources import sinks
from tradesight.sources.tables import month_key, scan_monthly_trades, table_path

MONTHLY = MonthlyScanWindow()

LEDGER_COLUMNS = [f.name for f in schemas.TRADE_LEDGER.fields]
UPSERT_COLUMNS = ["ticket", "login", "close_time", "cmd", "symbol", "std_lots", "profit_usd", "synced_at"]


def bad_row_reason():
    open_time, close_time = F.col("open_time"), F.col("close_time")
    return (F.when(open_time.isNull(), F.lit("open_time_missing"))
            .when(open_time > close_time, F.lit("open_after_close")))


def split_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rows with ``close_month``, and bad rows with a ``reason``."""
    tagged = raw.withColumn("reason", bad_row_reason()).withColumn("close_month", month_key(F.col("close_time")))
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def ingest_ledger(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Store ``raw`` rows: good ones in ``table`` by close month, bad ones in ``quarantine``."""
    good, bad = split_rows(raw.select(*LEDGER_COLUMNS))
    upsert_latest(spark, good, table, "ticket", "synced_at", "close_month")
    upsert_latest(spark, bad, quarantine, "ticket", "synced_at", "close_month")
    return sinks.read_stored(spark, table, good.schema)


def trade_ledger_ingest(spark: SparkSession, data_dir: str, table: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Load the raw ledger table of ``data_dir`` into clean month-partitioned storage."""
    base = run_dir(spark, "trade_ledger_ingest")
    raw = spark.read.schema(schemas.TRADE_LEDGER).parquet(table_path(data_dir, "trade_ledger"))
    return ingest_ledger(spark, raw, table or f"{base}/trades", quarantine or f"{base}/quarantine")


def merge_batch(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Merge one batch of later-arriving rows into the stored table, keyed by ticket.

    New tickets are inserted; a stored ticket is replaced when the incoming
    row has a later ``synced_at``. Of the close months in the batch, only those
    where a stored ticket comes again are rewritten; the others grow.
    """
    rows = batch.select(*UPSERT_COLUMNS).withColumn("close_month", month_key(F.col("close_time")))
    upsert_latest(spark, rows, table, "ticket", "synced_at", "close_month")


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*UPSERT_COLUMNS)


def store_by_month(trades: DataFrame, path: str) -> None:
    """Write trades partitioned by ``close_month`` (the storage layout the window scans prune on)."""
    sinks.sink_report(trades.withColumn("close_month", month_key(F.col("close_time"))), path, partition_by=["close_month"])


def monthly_trade_scan(spark: SparkSession, stored: str, start: datetime = MONTHLY.start,
                       end: datetime = MONTHLY.end) -> DataFrame:
    """Trades of a window from month-partitioned storage, every touched month read, each ticket once."""
    rows = scan_monthly_trades(spark, stored, start, end, ["ticket", "login", "close_time", "close_month"])
    return rows.distinct()


TRADE_LEDGER_INGEST_SQL = """
SELECT DISTINCT *, strftime(close_time, '%Y-%m') AS close_month FROM trade_ledger
WHERE open_time IS NOT NULL AND open_time <= close_time"""
