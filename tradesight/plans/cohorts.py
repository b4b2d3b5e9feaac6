"""Group cohort profit and loss from the trading platform's accounts and orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradesight.operators import cohorts as ops
from tradesight.params import CohortWindow
from tradesight.session import run_dir
from tradesight.sources import sinks
from tradesight.sources.tables import read_table

DEFAULT = CohortWindow()

ORDER_READ = ["ticket", "login", "cmd", "volume", "profit", "swaps", "close_time"]


def _users(spark, data_dir):
    return read_table(spark, data_dir, "platform_users", ["login", "group_name", "enable"])


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "platform_orders", ORDER_READ)


def select_cohort(spark: SparkSession, data_dir: str, pattern: str = DEFAULT.pattern) -> DataFrame:
    """Enabled accounts whose group name matches the pattern, letter case ignored."""
    return ops.select_cohort(_users(spark, data_dir), pattern)


def cohort_ledger(spark: SparkSession, data_dir: str, pattern: str = DEFAULT.pattern) -> DataFrame:
    return ops.cohort_ledger(_orders(spark, data_dir), select_cohort(spark, data_dir, pattern))


def lifetime_pnl(spark: SparkSession, data_dir: str, pattern: str = DEFAULT.pattern) -> DataFrame:
    return ops.lifetime_pnl(cohort_ledger(spark, data_dir, pattern))


def recent_profit(spark: SparkSession, data_dir: str, pattern: str = DEFAULT.pattern,
                  start: datetime = DEFAULT.recent_start, end: datetime = DEFAULT.recent_end) -> DataFrame:
    return ops.recent_profit(cohort_ledger(spark, data_dir, pattern), start, end)


def inactive_cohort_logins(spark: SparkSession, data_dir: str, pattern: str = DEFAULT.pattern) -> DataFrame:
    return ops.inactive_logins(select_cohort(spark, data_dir, pattern), _orders(spark, data_dir))


def cohort_pnl_report(spark: SparkSession, data_dir: str, pattern: str = DEFAULT.pattern,
                      start: datetime = DEFAULT.recent_start, end: datetime = DEFAULT.recent_end,
                      out_path: str | None = None) -> DataFrame:
    """Every cohort login with lifetime and recent P&L, stored as a table and ordered by login."""
    report = ops.cohort_pnl(select_cohort(spark, data_dir, pattern), _orders(spark, data_dir), start, end)
    path = out_path or f"{run_dir(spark, 'cohort_pnl_report')}/report"
    sinks.sink_report(report, path)
    return sinks.read_stored(spark, path, report.schema).orderBy("login")


def group_pnl_overview(spark: SparkSession, data_dir: str, start: datetime = DEFAULT.recent_start,
                       end: datetime = DEFAULT.recent_end) -> DataFrame:
    return ops.group_pnl_overview(_users(spark, data_dir), _orders(spark, data_dir), start, end)


def orphan_order_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.orphan_order_logins(_users(spark, data_dir), read_table(spark, data_dir, "platform_orders", ["login", "close_time"]))


_COHORT_SQL = """
WITH cohort AS (SELECT login, group_name FROM platform_users WHERE enable = 1 AND group_name ILIKE '%HD'),
led AS (
  SELECT ticket, login, cmd, volume, profit, swaps, close_time FROM platform_orders
  WHERE cmd <> 6 AND login IN (SELECT login FROM cohort)
)"""

SELECT_COHORT_SQL = _COHORT_SQL + "\nSELECT * FROM cohort"
COHORT_LEDGER_SQL = _COHORT_SQL + "\nSELECT * FROM led"
LIFETIME_PNL_SQL = _COHORT_SQL + """
SELECT login, CAST(SUM(volume) / 100 AS DECIMAL(28,2)) AS total_lot,
       CAST(COALESCE(SUM(profit), 0) AS DECIMAL(28,2)) AS total_profit,
       CAST(COALESCE(SUM(swaps), 0) AS DECIMAL(28,2)) AS total_swaps,
       CAST(COALESCE(SUM(profit), 0) + COALESCE(SUM(swaps), 0) AS DECIMAL(28,2)) AS net_profit
FROM led GROUP BY login"""
RECENT_PROFIT_SQL = _COHORT_SQL + """
SELECT login, CAST(SUM(profit) AS DECIMAL(28,2)) AS recent_week_net_profit FROM led
WHERE close_time BETWEEN TIMESTAMP '2026-04-20 00:00:00' AND TIMESTAMP '2026-04-20 23:59:59' GROUP BY login"""
INACTIVE_COHORT_LOGINS_SQL = _COHORT_SQL + """
SELECT login, group_name FROM cohort WHERE login NOT IN (SELECT login FROM led)"""
COHORT_PNL_REPORT_SQL = _COHORT_SQL + """
SELECT c.login,
       CAST(COALESCE(SUM(volume), 0) / 100 AS DECIMAL(28,2)) AS total_lot,
       CAST(COALESCE(SUM(profit), 0) AS DECIMAL(28,2)) AS total_profit,
       CAST(COALESCE(SUM(swaps), 0) AS DECIMAL(28,2)) AS total_swaps,
       CAST(COALESCE(SUM(profit), 0) + COALESCE(SUM(swaps), 0) AS DECIMAL(28,2)) AS net_profit,
       CAST(COALESCE(SUM(profit) FILTER (WHERE close_time BETWEEN TIMESTAMP '2026-04-20 00:00:00' AND TIMESTAMP '2026-04-20 23:59:59'), 0)
            AS DECIMAL(28,2)) AS recent_week_net_profit
FROM cohort c LEFT JOIN led l ON c.login = l.login GROUP BY c.login ORDER BY c.login"""

GROUP_PNL_OVERVIEW_SQL = """
WITH u AS (SELECT login, group_name FROM platform_users WHERE enable = 1),
o AS (SELECT * FROM platform_orders WHERE cmd <> 6),
per AS (
  SELECT u.group_name, u.login, COUNT(o.ticket) AS n, SUM(o.volume) AS v, SUM(o.profit) AS p, SUM(o.swaps) AS s,
         SUM(o.profit) FILTER (WHERE o.close_time BETWEEN TIMESTAMP '2026-04-20 00:00:00' AND TIMESTAMP '2026-04-20 23:59:59') AS r
  FROM u LEFT JOIN o ON u.login = o.login GROUP BY u.group_name, u.login
)
SELECT group_name, COUNT(*) AS n_logins, COUNT(*) FILTER (WHERE n > 0) AS n_active,
       CAST(COALESCE(SUM(v), 0) / 100 AS DECIMAL(28,2)) AS total_lot,
       CAST(COALESCE(SUM(p), 0) AS DECIMAL(28,2)) AS total_profit,
       CAST(COALESCE(SUM(s), 0) AS DECIMAL(28,2)) AS total_swaps,
       CAST(COALESCE(SUM(p), 0) + COALESCE(SUM(s), 0) AS DECIMAL(28,2)) AS net_profit,
       CAST(COALESCE(SUM(r), 0) AS DECIMAL(28,2)) AS recent_profit
FROM per GROUP BY group_name"""

ORPHAN_ORDER_LOGINS_SQL = """
SELECT login, COUNT(*) AS n_orders,
       MIN(close_time) FILTER (WHERE close_time <> TIMESTAMP '1970-01-01 00:00:00') AS first_close,
       MAX(close_time) FILTER (WHERE close_time <> TIMESTAMP '1970-01-01 00:00:00') AS last_close
FROM platform_orders WHERE login NOT IN (SELECT login FROM platform_users) GROUP BY login"""
