"""Structured Streaming jobs that keep the back-office tables current as rows arrive.

Every job reads a folder of Parquet files as a stream with a fixed schema and
handles each micro-batch in ``foreachBatch``:

* rows are appended to a keyed store only when their key is new, so a batch
  replayed after a restart, or a copy arriving days later, is stored once;
* daily totals are recomputed from the store for just the business days the
  batch touched and written with dynamic partition overwrite. A row later than
  the lateness allowance (behind the stream's watermark) is therefore not
  lost: its day is simply rerun in batch from the store. The watermark that the
  query reports for each batch tells which reruns came late; they are logged in
  a ``late_days`` table.

Progress lives in the checkpoint folder, so stopping and restarting a job
resumes after the last committed batch. ``availableNow`` processes what has
arrived and stops; a scheduler can run it as often as wanted, or the same
query can run with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradesight import schemas
from tradesight.functions.columns import BUSINESS_DAY_START_HOURS, business_day, hold_seconds, like
from tradesight.operators import cash as cash_ops
from tradesight.operators import trades as trade_ops
from tradesight.operators.scalping import big_win_threshold, cent_symbol
from tradesight.operators.store import append_new_keys, read_if_exists, touched_values
from tradesight.params import MailFilter, ScalpingRules, StrategyWindow
from tradesight.plans.ingest import LEDGER_COLUMNS, split_rows
from tradesight.sources import mail, sinks
from tradesight.sources.tables import month_key

RULES = ScalpingRules()
STRATEGY = StrategyWindow()
MAIL = MailFilter()
# A backlog is worked off in few batches; each re-reads the stored keys of the days it touches.
FILES_PER_BATCH = 64


# The query keeps the reports of its last hundred batches; they are picked up well before that many are done.
PROGRESS_SECONDS = 2


def _stream(spark: SparkSession, source: str, schema, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def ledger_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """CRM trade rows as their files land."""
    return _stream(spark, source, schemas.TRADE_LEDGER, files_per_batch)


def with_lateness(df: DataFrame, event_time: str, allowance: timedelta) -> DataFrame:
    """Declare the stream's watermark: the newest ``event_time`` seen so far, minus the allowance."""
    return df.withColumn("event_time", F.col(event_time).cast("timestamp")).withWatermark(
        "event_time", f"{int(allowance.total_seconds())} seconds")


def run_available(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> dict[int, datetime]:
    """Process everything that has arrived, batch by batch, then stop. Returns the watermark that held in each batch.

    Each micro-batch is read several times by its handler, so it is persisted
    for the length of the handler and released afterwards. Streams without a
    watermark, and batches before the first one, are left out of the result.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    query = (df.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    marks, running = {}, True
    while running:
        running = not query.awaitTermination(PROGRESS_SECONDS)
        for progress in query.recentProgress:
            mark = progress["eventTime"].get("watermark")
            if mark and progress["numInputRows"]:
                marks[progress["batchId"]] = datetime.fromisoformat(mark).replace(tzinfo=None)
    return {batch: mark for batch, mark in marks.items() if mark > datetime(1970, 1, 1)}


def _note_days(days: DataFrame, out: str, batch_id: int) -> None:
    """Record which business days got new rows in a batch."""
    sinks.append_report(days.select("business_day").distinct().withColumn("batch_id", F.lit(batch_id).cast("long")), f"{out}/batch_days")


def _log_late(spark: SparkSession, out: str, watermarks: dict[int, datetime]) -> None:
    """Record the days that got rows although they had ended before their batch's watermark."""
    days = read_if_exists(spark, f"{out}/batch_days")
    if days is None or not watermarks:
        return
    marks = spark.createDataFrame(list(watermarks.items()), "batch_id long, watermark timestamp_ntz")
    ended = F.col("business_day").cast("timestamp_ntz") + F.make_interval(hours=F.lit(24 + BUSINESS_DAY_START_HOURS))
    late = days.join(marks, "batch_id").where(ended <= F.col("watermark"))
    sinks.append_report(late.select("business_day", "batch_id", "watermark"), f"{out}/late_days")


def _rerun_days(spark: SparkSession, store: str, days: list, compute: Callable[[DataFrame], DataFrame],
                out: str) -> None:
    if not days:
        return
    rows = spark.read.parquet(store).where(F.col("business_day").isin(days))
    sinks.sink_report(compute(rows), out, partition_by=["business_day"])


# Trade ingest -------------------------------------------------------------------------------

def trade_ingest_stream(spark: SparkSession, source: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the clean month-partitioned trade table current; bad rows go to quarantine with a reason."""
    table, quarantine = f"{out}/trades", f"{out}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_rows(batch.select(*LEDGER_COLUMNS))
        append_new_keys(spark, good, table, ["ticket"], ["close_month"])
        append_new_keys(spark, bad, quarantine, ["ticket"], ["close_month"])

    run_available(ledger_stream(spark, source, files_per_batch), handle, f"{out}/_checkpoint")
    stored = T.StructType([*schemas.TRADE_LEDGER.fields, T.StructField("close_month", T.StringType())])
    return sinks.read_stored(spark, table, stored)


# Short-hold business-day totals ---------------------------------------------------------------

def _short_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("business_day", "login", "business_group").agg(
        F.sum("std_lots").cast("decimal(28,2)").alias("total_lots"),
        F.sum("profit_usd").cast("decimal(28,2)").alias("total_profit_usd"),
        F.count(F.lit(1)).alias("trade_count"))


def business_day_totals_stream(spark: SparkSession, source: str, out: str, files_per_batch: int = FILES_PER_BATCH,
                               allowance: timedelta = timedelta(days=2)) -> DataFrame:
    """Short-hold totals per business day, login and group, kept current as trades arrive."""
    store, totals = f"{out}/short_trades", f"{out}/totals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(trade_ops.short_hold_filter()).select(
            "ticket", "login", "business_group", "std_lots", "profit_usd",
            business_day(F.col("close_time")).alias("business_day"))
        fresh = append_new_keys(spark, rows, store, ["ticket"], ["business_day"])
        _note_days(fresh, out, batch_id)
        # All days of the batch, not only those of new rows: a replayed batch may have stored its rows but not its totals.
        _rerun_days(spark, store, touched_values(rows, "business_day"), _short_totals, totals)

    trades = with_lateness(ledger_stream(spark, source, files_per_batch), "close_time", allowance)
    _log_late(spark, out, run_available(trades, handle, f"{out}/_checkpoint"))
    return read_or_empty(spark, totals, "business_day date, login bigint, business_group string, "
                                         "total_lots decimal(28,2), total_profit_usd decimal(28,2), trade_count bigint")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stream's stored output, or an empty table of that schema when nothing qualified yet."""
    return sinks.read_stored(spark, path, T.StructType.fromDDL(schema))


# Big-win alerts -------------------------------------------------------------------------------

def big_win_alert_stream(spark: SparkSession, source: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """One alert per quick big-win trade (held under a minute, profit above the threshold)."""
    alerts = f"{out}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        hold = hold_seconds(F.col("open_time"), F.col("close_time"))
        hits = batch.where(
            F.col("cmd").isin(0, 1) & (F.col("open_time") <= F.col("close_time")) & (hold < RULES.scalp_seconds)
            & (F.col("profit_usd") > big_win_threshold(cent_symbol(F.col("symbol")))))
        rows = hits.select("ticket", "login", "symbol", hold.alias("hold_seconds"), "profit_usd", "close_time",
                           F.current_timestamp().alias("alerted_at"),
                           month_key(F.col("close_time")).alias("close_month"))
        append_new_keys(spark, rows, alerts, ["ticket"], ["close_month"])

    run_available(ledger_stream(spark, source, files_per_batch), handle, f"{out}/_checkpoint")
    return read_or_empty(spark, alerts, "ticket bigint, login bigint, symbol string, hold_seconds bigint, "
                                         "profit_usd decimal(18,2), close_time timestamp_ntz, alerted_at timestamp")


# Strategy activity ----------------------------------------------------------------------------

def _ea_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("business_day", "login").agg(
        F.sum("lots").cast("decimal(28,2)").alias("total_lots"),
        F.sum("profit_usd").cast("decimal(28,2)").alias("total_profit"),
        F.count(F.lit(1)).alias("trade_count"))


def ea_activity_stream(spark: SparkSession, source: str, out: str, pattern: str = STRATEGY.pattern,
                       files_per_batch: int = FILES_PER_BATCH, allowance: timedelta = timedelta(days=2)) -> DataFrame:
    """Running lots, profit and trades of the strategy's accounts per business day."""
    store, totals = f"{out}/ea_trades", f"{out}/totals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(like(F.col("comment"), pattern)).select(
            "ticket", "login", "lots", "profit_usd", business_day(F.col("close_time")).alias("business_day"))
        fresh = append_new_keys(spark, rows, store, ["ticket"], ["business_day"])
        _note_days(fresh, out, batch_id)
        # All days of the batch, not only those of new rows: a replayed batch may have stored its rows but not its totals.
        _rerun_days(spark, store, touched_values(rows, "business_day"), _ea_totals, totals)

    trades = with_lateness(ledger_stream(spark, source, files_per_batch), "close_time", allowance)
    _log_late(spark, out, run_available(trades, handle, f"{out}/_checkpoint"))
    return read_or_empty(spark, totals, "business_day date, login bigint, total_lots decimal(28,2), "
                                         "total_profit decimal(28,2), trade_count bigint")


# Daily cash -----------------------------------------------------------------------------------

def _cash_totals(rows: DataFrame) -> DataFrame:
    dep = F.col("direction") == "deposit"
    wd = F.col("direction") == "withdrawal"
    agg = rows.groupBy("business_day", "account_type").agg(
        F.coalesce(F.sum(F.when(dep, F.col("usd_amount"))), F.lit(0)).cast("decimal(28,2)").alias("deposits"),
        F.coalesce(F.sum(F.when(wd, F.col("usd_amount"))), F.lit(0)).cast("decimal(28,2)").alias("withdrawals"),
        F.count_if(dep).alias("n_deposits"),
        F.count_if(wd).alias("n_withdrawals"))
    return agg.withColumn("net", (F.col("deposits") - F.col("withdrawals")).cast("decimal(28,2)"))


def cash_daily_stream(spark: SparkSession, deposits_source: str, withdrawals_source: str, out: str,
                      files_per_batch: int = FILES_PER_BATCH, allowance: timedelta = timedelta(days=2)) -> DataFrame:
    """Daily completed deposits and withdrawals per account type, from two streams at once."""
    store, totals = f"{out}/movements", f"{out}/totals"
    dep = _stream(spark, deposits_source, schemas.CASH_DEPOSITS, files_per_batch)
    wd = _stream(spark, withdrawals_source, schemas.CASH_WITHDRAWALS, files_per_batch)
    moves = cash_ops.movements(dep, wd, extra=("status",)).where(
        (F.col("status") == "completed") & F.col("completion_time").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "direction", "movement_id", "account_type", "usd_amount",
            business_day(F.col("completion_time")).alias("business_day"))
        fresh = append_new_keys(spark, rows, store, ["direction", "movement_id"], ["business_day"])
        _note_days(fresh, out, batch_id)
        # All days of the batch, not only those of new rows: a replayed batch may have stored its rows but not its totals.
        _rerun_days(spark, store, touched_values(rows, "business_day"), _cash_totals, totals)

    _log_late(spark, out, run_available(with_lateness(moves, "completion_time", allowance), handle, f"{out}/_checkpoint"))
    return read_or_empty(spark, totals, "business_day date, account_type int, deposits decimal(28,2), "
                                         "withdrawals decimal(28,2), n_deposits bigint, n_withdrawals bigint, "
                                         "net decimal(28,2)")


# Mailed reports -------------------------------------------------------------------------------

def report_mail_stream(spark: SparkSession, source: str, out: str, subject_keyword: str = MAIL.subject_keyword,
                       sender: str = MAIL.sender, suffix: str = ".csv", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Report lines per day as mails arrive; a later qualifying mail of a day replaces its lines.

    Every qualifying mail is recorded with its lines (keyed by message id);
    a day's current lines are those of its newest qualifying mail, so a resend
    without a report attachment leaves its day empty.
    """
    cands_path, lines_path = f"{out}/candidates", f"{out}/lines"

    def handle(batch: DataFrame, batch_id: int) -> None:
        cands = mail.candidates(batch, subject_keyword, sender)
        append_new_keys(spark, cands.select("report_date", "message_id", "received_time"), cands_path,
                        ["message_id"], ["report_date"])
        att = mail.first_attachment(F.col("attachments"), suffix)
        reports = cands.select("report_date", "message_id", att.alias("att")).where(F.col("att").isNotNull()).select(
            "report_date", "message_id", F.col("att.file_name").alias("file_name"), F.col("att.content").alias("content"))
        append_new_keys(spark, mail.typed_lines(mail.report_rows(reports)), lines_path, ["message_id", "line_no"],
                        ["report_date"])

    run_available(_stream(spark, source, schemas.REPORT_MAIL, files_per_batch), handle, f"{out}/_checkpoint")
    return current_report_lines(spark, cands_path, lines_path)


def current_report_lines(spark: SparkSession, cands_path: str, lines_path: str) -> DataFrame:
    cands = sinks.read_stored(spark, cands_path, T.StructType.fromDDL(
        "report_date date, message_id bigint, received_time timestamp_ntz"))
    line_schema = T.StructType([*schemas.REPORT_LINES.fields, T.StructField("message_id", T.LongType())])
    lines = sinks.read_stored(spark, lines_path, line_schema)
    newest = mail.newest_per_day(cands)
    return lines.join(newest.select("report_date", "message_id"), ["report_date", "message_id"], "left_semi").select(
        *mail.LINE_COLUMNS)
