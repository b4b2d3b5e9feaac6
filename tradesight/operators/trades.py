"""Selections and aggregates over the CRM trade ledger.

The ledger can hold a row twice (same ticket, identical row). Every operator
that sums or counts first keeps one row per ticket; operators whose result a
copy cannot change (min, max, distinct counts) skip that shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesight.functions.columns import business_day, in_window, like

TRADE_COLUMNS = [
    "ticket", "login", "open_time", "cmd", "symbol", "lots", "open_price",
    "close_time", "close_price", "business_group", "profit", "comment",
]

MARKET_CMDS = (0, 1)


def distinct_tickets(trades: DataFrame) -> DataFrame:
    """One row per ticket. Copies of a ticket are identical, so equal rows are folded.

    Pass only the columns needed: all of them are grouped on, which hashes rows
    instead of sorting them, and folds copies before anything is shuffled.
    """
    return trades.distinct()


def market_trades(trades: DataFrame) -> DataFrame:
    """Buy and sell trades only (cmd 0 or 1): no pending orders or balance rows."""
    return trades.where(F.col("cmd").isin(*MARKET_CMDS))


def as_trade_rows(trades: DataFrame) -> DataFrame:
    """The published trade columns; ``profit`` is the USD profit."""
    return trades.withColumnRenamed("profit_usd", "profit").select(*TRADE_COLUMNS)


def ea_trades(trades: DataFrame, pattern: str, start: datetime, end: datetime | None = None,
              ignore_case: bool = True) -> DataFrame:
    """Trades of one automated strategy: comment LIKE ``pattern`` and closed in the window.

    The time predicate reaches the Parquet scan; LIKE runs right after it.
    """
    selected = trades.where(in_window(F.col("close_time"), start, end) & like(F.col("comment"), pattern, ignore_case))
    return distinct_tickets(as_trade_rows(selected))


def account_commented_trades(trades: DataFrame, login: int | None, start: datetime, end: datetime | None = None) -> DataFrame:
    """One login's trades (every login's for None) in the window that carry any comment (trailing blanks ignored)."""
    selected = trades.where(
        (F.lit(True) if login is None else F.col("login") == F.lit(login))
        & in_window(F.col("close_time"), start, end)
        & F.coalesce(F.rtrim(F.col("comment")) != F.lit(""), F.lit(False))
    )
    return distinct_tickets(as_trade_rows(selected))


def short_hold_filter(min_lots: str = "0.1", max_lots: str = "50", min_seconds: int = 0, max_seconds: int = 180):
    """Inclusive bands on standard lots and the stored hold; a null hold never passes."""
    return (
        F.col("std_lots").between(F.lit(min_lots).cast("decimal(18,2)"), F.lit(max_lots).cast("decimal(18,2)"))
        & F.col("ticket_time").between(F.lit(min_seconds), F.lit(max_seconds))
    )


def short_hold_trades(trades: DataFrame, start: datetime, end: datetime, min_lots: str = "0.1", max_lots: str = "50",
                      min_seconds: int = 0, max_seconds: int = 180) -> DataFrame:
    selected = trades.where(
        in_window(F.col("close_time"), start, end)
        & short_hold_filter(min_lots, max_lots, min_seconds, max_seconds)
    )
    return distinct_tickets(selected.select(
        "ticket", "login", "business_group", "std_lots", "profit_usd", "ticket_time", "close_time"
    ))


def login_group_totals(short_trades: DataFrame) -> DataFrame:
    """Per (login, business_group): standard lots and USD profit. A null group is its own group."""
    return short_trades.groupBy("login", "business_group").agg(
        F.sum("std_lots").cast("decimal(28,2)").alias("total_lots"),
        F.sum("profit_usd").cast("decimal(28,2)").alias("total_profit_usd"),
    )


def business_day_totals(trades: DataFrame, min_lots: str = "0.1", max_lots: str = "50",
                        min_seconds: int = 0, max_seconds: int = 180, day_start_hours: int = 9) -> DataFrame:
    """Short-hold totals for every business day (09:00 to 09:00 by default) in one pass."""
    selected = distinct_tickets(
        trades.where(short_hold_filter(min_lots, max_lots, min_seconds, max_seconds))
        .select("ticket", "login", "business_group", "std_lots", "profit_usd", "close_time")
    )
    return (
        selected.withColumn("business_day", business_day(F.col("close_time"), day_start_hours))
        .groupBy("business_day", "login", "business_group")
        .agg(
            F.sum("std_lots").cast("decimal(28,2)").alias("total_lots"),
            F.sum("profit_usd").cast("decimal(28,2)").alias("total_profit_usd"),
            F.count(F.lit(1)).alias("trade_count"),
        )
    )


def drawn_and_final_totals(trades: DataFrame, drawn_hours: int = 10) -> DataFrame:
    """Short-hold totals per business day, login and group: from the trades that had arrived when the sheet was drawn, and from all.

    The sheet of a business day is drawn at ``drawn_hours`` o'clock of the next day.
    """
    selected = distinct_tickets(trades.where(short_hold_filter()).select(
        "ticket", "login", "business_group", "std_lots", "profit_usd", "close_time", "synced_at"))
    rows = selected.withColumn("business_day", business_day(F.col("close_time")))
    on_time = F.col("synced_at") <= F.col("business_day").cast("timestamp_ntz") + F.make_interval(hours=F.lit(24 + drawn_hours))

    def total(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(28,2)")

    return rows.groupBy("business_day", "login", "business_group").agg(
        total(F.when(on_time, F.col("std_lots"))).alias("lots_drawn"), total(F.col("std_lots")).alias("lots_final"),
        total(F.when(on_time, F.col("profit_usd"))).alias("profit_drawn"), total(F.col("profit_usd")).alias("profit_final"),
        F.count_if(on_time).alias("drawn_trades"), F.count_if(~on_time).alias("late_trades"))


def first_business_group(trades: DataFrame) -> DataFrame:
    """Per login, the group on its earliest row by (close_time, ticket), and how many groups it used.

    A copy of a row cannot change a minimum or a distinct count, so no
    de-duplication shuffle is needed. Rows first collapse to one per (login,
    group) with its earliest key, then to one per login: two aggregations that
    both combine map-side, with no row expansion for the distinct count.
    """
    per_group = trades.groupBy("login", "business_group").agg(F.min(F.struct("close_time", "ticket")).alias("first"))
    return per_group.groupBy("login").agg(
        F.min_by("business_group", F.col("first")).alias("business_group"),
        F.count("business_group").alias("n_groups"),
    )


def login_summary(ea_rows: DataFrame) -> DataFrame:
    """Per login of the strategy trades: lots, profit, trade count and first business group."""
    return ea_rows.groupBy("login").agg(
        F.sum("lots").cast("decimal(28,2)").alias("total_lots"),
        F.sum("profit").cast("decimal(28,2)").alias("total_profit"),
        F.count("comment").alias("trade_count"),
        F.min_by("business_group", F.struct("close_time", "ticket")).alias("business_group"),
    )


def trade_totals(ea_rows: DataFrame) -> DataFrame:
    """One row: lots, profit, trades and logins of all selected trades (0 when none)."""
    per_login = ea_rows.groupBy("login").agg(
        F.sum("lots").alias("lots"), F.sum("profit").alias("profit"), F.count(F.lit(1)).alias("n"))
    return per_login.agg(
        F.coalesce(F.sum("lots"), F.lit(0)).cast("decimal(28,2)").alias("total_lots"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast("decimal(28,2)").alias("total_profit"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("trade_count"),
        F.count(F.lit(1)).alias("login_count"),
    )


# Comment prefixes that mark platform notes or cash operations rather than a strategy.
NON_STRATEGY_PREFIXES = ("[", "so:", "from #", "copy:", "wd ref", "cancelled", "deposit")


def strategy_name(comment):
    """The strategy a comment names: lower case, trimmed, cut before the first space.

    Returns null for comments that are empty or are platform notes.
    """
    cleaned = F.regexp_replace(F.lower(comment), r"(?U)^\s+|\s+$", "")
    is_note = F.lit(False)
    for prefix in NON_STRATEGY_PREFIXES:
        is_note = is_note | cleaned.startswith(prefix)
    name = F.split(cleaned, " ", 2).getItem(0)
    return F.when((cleaned != "") & ~is_note, name)


def ea_daily_activity(trades: DataFrame) -> DataFrame:
    """Per business day and strategy: distinct logins, trades, lots and profit.

    Totals are taken per login first, so the distinct login count is a plain
    count of the second aggregation.
    """
    rows = distinct_tickets(
        trades.where(F.col("comment").isNotNull()).select("ticket", "login", "close_time", "comment", "lots", "profit_usd")
    )
    return (
        rows.withColumn("strategy", strategy_name(F.col("comment")))
        .where(F.col("strategy").isNotNull())
        .withColumn("business_day", business_day(F.col("close_time")))
        .groupBy("business_day", "strategy", "login")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("lots").alias("lots"), F.sum("profit_usd").alias("profit"))
        .groupBy("business_day", "strategy")
        .agg(
            F.count(F.lit(1)).alias("logins"),
            F.sum("n").alias("trade_count"),
            F.sum("lots").cast("decimal(28,2)").alias("total_lots"),
            F.sum("profit").cast("decimal(28,2)").alias("total_profit"),
        )
    )
