"""Daily short-hold leaderboards: trades of ordinary size held three minutes or
less, totalled per account and business group, for one window or for every
09:00-to-09:00 business day in one pass."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesight.operators import ranking
from tradesight.operators import trades as trade_ops
from tradesight.params import DailyWindow
from tradesight.session import run_dir, stage
from tradesight.sources import sinks
from tradesight.sources.tables import read_table

DEFAULT = DailyWindow()

SHORT_READ = ["ticket", "login", "business_group", "std_lots", "profit_usd", "ticket_time", "close_time"]


def short_hold_trades(spark: SparkSession, data_dir: str, start: datetime = DEFAULT.start, end: datetime = DEFAULT.end,
                      min_lots: str = DEFAULT.min_lots, max_lots: str = DEFAULT.max_lots,
                      min_seconds: int = DEFAULT.min_seconds, max_seconds: int = DEFAULT.max_seconds) -> DataFrame:
    """Trades of 0.1 to 50 standard lots with a stored hold of 0 to 180 s, closed in the window."""
    trades = read_table(spark, data_dir, "trade_ledger", SHORT_READ)
    return trade_ops.short_hold_trades(trades, start, end, min_lots, max_lots, min_seconds, max_seconds)


def login_group_totals(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return trade_ops.login_group_totals(short_hold_trades(spark, data_dir, **kw))


def short_hold_order(by: str):
    return [F.col(by).desc_nulls_last(), F.col("login").asc(), F.col("business_group").asc_nulls_last()]


def _top(totals: DataFrame, by: str, n: int) -> DataFrame:
    board = ranking.top_n(totals, short_hold_order(by), n)
    return board.select(F.col("rank").cast("int"), "login", "business_group", "total_lots", "total_profit_usd")


def short_hold_top_lots(spark: SparkSession, data_dir: str, n: int = DEFAULT.top_n, **kw) -> DataFrame:
    return _top(login_group_totals(spark, data_dir, **kw), "total_lots", n)


def short_hold_top_profit(spark: SparkSession, data_dir: str, n: int = DEFAULT.top_n, **kw) -> DataFrame:
    return _top(login_group_totals(spark, data_dir, **kw), "total_profit_usd", n)


def business_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short-hold lots, profit and trades per business day, login and group, all days at once."""
    trades = read_table(spark, data_dir, "trade_ledger", SHORT_READ)
    return trade_ops.business_day_totals(trades)


def backfill_boards(totals: DataFrame, n: int) -> DataFrame:
    """Top-n by lots and by profit for every business day of ``totals``."""
    boards = []
    for section, by in (("by_lots", "total_lots"), ("by_profit", "total_profit_usd")):
        ranked = ranking.top_n(totals, short_hold_order(by), n, per=["business_day"])
        boards.append(ranked.select(
            "business_day", F.lit(section).alias("section"), F.col("rank").cast("int"), "login", "business_group",
            "total_lots", "total_profit_usd"))
    return boards[0].unionByName(boards[1])


def daily_leaderboards_backfill(spark: SparkSession, data_dir: str, n: int = DEFAULT.top_n,
                                out_path: str | None = None) -> DataFrame:
    """Short-hold top-n leaderboards for every business day in the data, in one run.

    The boards are stored partitioned by business day with dynamic partition
    overwrite, so a rerun replaces only the days it computed.
    """
    totals = business_day_totals(spark, data_dir)
    boards = stage(backfill_boards(totals, n))
    path = out_path or f"{run_dir(spark, 'daily_leaderboards_backfill')}/boards"
    sinks.sink_report(boards, path, partition_by=["business_day"])
    return boards


def late_trade_restatements(spark: SparkSession, data_dir: str, n: int = DEFAULT.top_n, drawn_hours: int = 10) -> DataFrame:
    """How far trades that arrived late changed each day's short-hold sheet after it was drawn up.

    A day's sheet is drawn at ``drawn_hours`` o'clock of the next day from the
    trades that had arrived by then; the final one uses all. Sums of both, the
    late trades, and the leaderboard places (top ``n`` by lots and by profit) that
    the drawn sheet missed.
    """
    pairs = stage(trade_ops.drawn_and_final_totals(read_table(spark, data_dir, "trade_ledger", [*SHORT_READ, "synced_at"]), drawn_hours))
    keys = ["business_day", "login", "business_group"]
    final = backfill_boards(pairs.select(*keys, F.col("lots_final").alias("total_lots"), F.col("profit_final").alias("total_profit_usd")), n)
    drawn = backfill_boards(pairs.where("drawn_trades > 0").select(
        *keys, F.col("lots_drawn").alias("total_lots"), F.col("profit_drawn").alias("total_profit_usd")), n)
    same = [F.col(f"f.{k}").eqNullSafe(F.col(f"d.{k}")) for k in ("section", *keys)]
    missed = final.alias("f").join(drawn.alias("d"), same, "left_anti").groupBy("business_day").agg(
        F.count_if(F.col("section") == "by_lots").alias("missed_by_lots"), F.count_if(F.col("section") == "by_profit").alias("missed_by_profit"))
    sums = [F.sum(c).cast("decimal(28,2)").alias(c) for c in ("lots_drawn", "lots_final", "profit_drawn", "profit_final")]
    days = pairs.groupBy("business_day").agg(*sums, F.sum("late_trades").alias("late_trades"))
    return days.join(missed, "business_day", "left").na.fill(0, ["missed_by_lots", "missed_by_profit"])


_SHORT_SQL = """
WITH s AS (
  SELECT DISTINCT ticket, login, business_group, std_lots, profit_usd, ticket_time, close_time FROM trade_ledger
  WHERE std_lots BETWEEN 0.1 AND 50 AND ticket_time BETWEEN 0 AND 180
    AND close_time >= TIMESTAMP '2026-03-09 09:00:00' AND close_time <= TIMESTAMP '2026-03-10 09:00:00'
),
g AS (
  SELECT login, business_group, CAST(SUM(std_lots) AS DECIMAL(28,2)) AS total_lots,
         CAST(SUM(profit_usd) AS DECIMAL(28,2)) AS total_profit_usd
  FROM s GROUP BY login, business_group
)"""

SHORT_HOLD_TRADES_SQL = _SHORT_SQL + "\nSELECT * FROM s"
LOGIN_GROUP_TOTALS_SQL = _SHORT_SQL + "\nSELECT * FROM g"
SHORT_HOLD_TOP_LOTS_SQL = _SHORT_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_lots DESC NULLS LAST, login, business_group NULLS LAST) AS INT) AS rank, *
FROM g QUALIFY rank <= 10"""
SHORT_HOLD_TOP_PROFIT_SQL = _SHORT_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_profit_usd DESC NULLS LAST, login, business_group NULLS LAST) AS INT) AS rank, *
FROM g QUALIFY rank <= 10"""

_DAYS_SQL = """
WITH s AS (
  SELECT DISTINCT ticket, login, business_group, std_lots, profit_usd, close_time FROM trade_ledger
  WHERE std_lots BETWEEN 0.1 AND 50 AND ticket_time BETWEEN 0 AND 180
),
d AS (
  SELECT CAST(close_time - INTERVAL 9 HOUR AS DATE) AS business_day, login, business_group,
         CAST(SUM(std_lots) AS DECIMAL(28,2)) AS total_lots, CAST(SUM(profit_usd) AS DECIMAL(28,2)) AS total_profit_usd,
         COUNT(*) AS trade_count
  FROM s GROUP BY ALL
)"""

BUSINESS_DAY_TOTALS_SQL = _DAYS_SQL + "\nSELECT * FROM d"

DAILY_LEADERBOARDS_BACKFILL_SQL = _DAYS_SQL + """
SELECT business_day, 'by_lots' AS section,
       CAST(ROW_NUMBER() OVER (PARTITION BY business_day ORDER BY total_lots DESC NULLS LAST, login, business_group NULLS LAST) AS INT) AS rank,
       login, business_group, total_lots, total_profit_usd
FROM d QUALIFY rank <= 10
UNION ALL
SELECT business_day, 'by_profit',
       CAST(ROW_NUMBER() OVER (PARTITION BY business_day ORDER BY total_profit_usd DESC NULLS LAST, login, business_group NULLS LAST) AS INT),
       login, business_group, total_lots, total_profit_usd
FROM d QUALIFY ROW_NUMBER() OVER (PARTITION BY business_day ORDER BY total_profit_usd DESC NULLS LAST, login, business_group NULLS LAST) <= 10"""


LATE_TRADE_RESTATEMENTS_SQL = """
WITH s AS (
  SELECT DISTINCT ticket, login, business_group, std_lots, profit_usd, CAST(close_time - INTERVAL 9 HOUR AS DATE) AS business_day, synced_at
  FROM trade_ledger WHERE std_lots BETWEEN 0.1 AND 50 AND ticket_time BETWEEN 0 AND 180
),
a AS (SELECT *, synced_at <= business_day + INTERVAL 34 HOUR AS drawn FROM s),
b AS (
  SELECT business_day, login, business_group, sheet, SUM(std_lots) AS lots, SUM(profit_usd) AS profit
  FROM a, (SELECT UNNEST(['drawn', 'final']) AS sheet) WHERE drawn OR sheet = 'final' GROUP BY ALL
),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY business_day, sheet ORDER BY lots DESC, login, business_group NULLS LAST) AS by_lots,
         ROW_NUMBER() OVER (PARTITION BY business_day, sheet ORDER BY profit DESC, login, business_group NULLS LAST) AS by_profit
  FROM b
),
m AS (
  SELECT f.business_day, COUNT(*) FILTER (f.by_lots <= 10 AND COALESCE(d.by_lots, 99) > 10) AS missed_by_lots,
         COUNT(*) FILTER (f.by_profit <= 10 AND COALESCE(d.by_profit, 99) > 10) AS missed_by_profit
  FROM (FROM r WHERE sheet = 'final') f LEFT JOIN (FROM r WHERE sheet = 'drawn') d
    ON f.business_day = d.business_day AND f.login = d.login AND f.business_group IS NOT DISTINCT FROM d.business_group
  GROUP BY ALL
)
SELECT business_day, CAST(COALESCE(SUM(std_lots) FILTER (drawn), 0) AS DECIMAL(28,2)) AS lots_drawn, CAST(SUM(std_lots) AS DECIMAL(28,2)) AS lots_final,
       CAST(COALESCE(SUM(profit_usd) FILTER (drawn), 0) AS DECIMAL(28,2)) AS profit_drawn, CAST(SUM(profit_usd) AS DECIMAL(28,2)) AS profit_final,
       COUNT(*) FILTER (NOT drawn) AS late_trades, ANY_VALUE(missed_by_lots) AS missed_by_lots, ANY_VALUE(missed_by_profit) AS missed_by_profit
FROM a JOIN m USING (business_day) GROUP BY business_day"""
