"""Cohorts of platform accounts and their profit and loss from the platform's orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesight.functions.columns import in_window, like

BALANCE_CMD = 6
# A still-open position carries this close time on the platform.
OPEN_POSITION_STAMP = datetime(1970, 1, 1, 0, 0, 0)


def select_cohort(users: DataFrame, pattern: str, ignore_case: bool = True) -> DataFrame:
    """Enabled logins whose group name matches ``pattern`` (SQL LIKE; trailing blanks count)."""
    return users.where((F.col("enable") == 1) & like(F.col("group_name"), pattern, ignore_case)).select("login", "group_name")


def trading_orders(orders: DataFrame) -> DataFrame:
    """Orders other than balance operations; a null cmd is dropped as well."""
    return orders.where(F.col("cmd") != BALANCE_CMD)


def cohort_ledger(orders: DataFrame, cohort: DataFrame) -> DataFrame:
    """Order rows of the cohort's logins, without balance operations."""
    return trading_orders(orders).join(cohort.select("login"), "login", "left_semi").select(
        "ticket", "login", "cmd", "volume", "profit", "swaps", "close_time")


def _lots(volume_sum):
    # Volume is stored in hundredths of a lot.
    return (volume_sum.cast("decimal(38,0)") / F.lit(100)).cast("decimal(28,2)")


def pnl_columns(recent_start: datetime, recent_end: datetime) -> list:
    """Aggregates of one pass over orders: lifetime lots, profit, swaps and recent profit."""
    recent = in_window(F.col("close_time"), recent_start, recent_end)
    return [
        F.sum("volume").alias("volume_sum"),
        F.sum("profit").alias("profit_sum"),
        F.sum("swaps").alias("swaps_sum"),
        F.sum(F.when(recent, F.col("profit"))).alias("recent_sum"),
        F.count_if(recent).alias("recent_rows"),
        F.count(F.lit(1)).alias("order_rows"),
    ]


def lifetime_pnl(ledger: DataFrame) -> DataFrame:
    """Per login: lots (volume / 100), profit, swaps and net profit, with no time filter."""
    agg = ledger.groupBy("login").agg(
        F.sum("volume").alias("v"), F.sum("profit").alias("p"), F.sum("swaps").alias("s"))
    p = F.coalesce(F.col("p"), F.lit(0)).cast("decimal(28,2)")
    s = F.coalesce(F.col("s"), F.lit(0)).cast("decimal(28,2)")
    return agg.select(
        "login",
        _lots(F.coalesce(F.col("v"), F.lit(0))).alias("total_lot"),
        p.alias("total_profit"),
        s.alias("total_swaps"),
        (p + s).cast("decimal(28,2)").alias("net_profit"),
    )


def recent_profit(ledger: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Per login with rows in the period: their summed profit (swaps not included)."""
    return ledger.where(in_window(F.col("close_time"), start, end)).groupBy("login").agg(
        F.sum("profit").cast("decimal(28,2)").alias("recent_week_net_profit"))


def inactive_logins(cohort: DataFrame, orders: DataFrame) -> DataFrame:
    """Cohort logins with no order other than balance operations."""
    return cohort.join(trading_orders(orders).select("login"), "login", "left_anti").select("login", "group_name")


def cohort_pnl(cohort: DataFrame, orders: DataFrame, recent_start: datetime, recent_end: datetime) -> DataFrame:
    """Lifetime and recent profit and loss of every cohort login, zeros for inactive ones.

    One conditional aggregate over the cohort's orders gives both the lifetime
    and the recent figures; a left join from the cohort keeps inactive logins.
    """
    per_login = (
        trading_orders(orders).join(cohort.select("login"), "login", "left_semi")
        .groupBy("login").agg(*pnl_columns(recent_start, recent_end))
    )
    joined = cohort.select("login").join(per_login, "login", "left")
    p = F.coalesce(F.col("profit_sum"), F.lit(0)).cast("decimal(28,2)")
    s = F.coalesce(F.col("swaps_sum"), F.lit(0)).cast("decimal(28,2)")
    return joined.select(
        "login",
        _lots(F.coalesce(F.col("volume_sum"), F.lit(0))).alias("total_lot"),
        p.alias("total_profit"),
        s.alias("total_swaps"),
        (p + s).cast("decimal(28,2)").alias("net_profit"),
        F.coalesce(F.col("recent_sum"), F.lit(0)).cast("decimal(28,2)").alias("recent_week_net_profit"),
    )


def group_pnl_overview(users: DataFrame, orders: DataFrame, recent_start: datetime, recent_end: datetime) -> DataFrame:
    """Profit and loss of every group at once.

    Orders are aggregated per login first (map-side partial aggregation keeps a
    busy login cheap), then joined to enabled accounts, then rolled up per group.
    """
    per_login = trading_orders(orders).groupBy("login").agg(*pnl_columns(recent_start, recent_end))
    enabled = users.where(F.col("enable") == 1).select("login", "group_name")
    joined = enabled.join(per_login, "login", "left")
    out = joined.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("n_logins"),
        F.count_if(F.col("order_rows") > 0).alias("n_active"),
        F.sum("volume_sum").alias("v"),
        F.sum("profit_sum").alias("p"),
        F.sum("swaps_sum").alias("s"),
        F.sum("recent_sum").alias("r"),
    )
    p = F.coalesce(F.col("p"), F.lit(0)).cast("decimal(28,2)")
    s = F.coalesce(F.col("s"), F.lit(0)).cast("decimal(28,2)")
    return out.select(
        "group_name", "n_logins", "n_active",
        _lots(F.coalesce(F.col("v"), F.lit(0))).alias("total_lot"),
        p.alias("total_profit"), s.alias("total_swaps"), (p + s).cast("decimal(28,2)").alias("net_profit"),
        F.coalesce(F.col("r"), F.lit(0)).cast("decimal(28,2)").alias("recent_profit"),
    )


def orphan_order_logins(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Logins with platform orders but no account row: order count and first/last close."""
    closed = F.when(F.col("close_time") != F.lit(OPEN_POSITION_STAMP), F.col("close_time"))
    per_login = orders.groupBy("login").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.min(closed).alias("first_close"),
        F.max(closed).alias("last_close"),
    )
    return per_login.join(users.select("login"), "login", "left_anti")
