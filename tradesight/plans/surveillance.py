"""Surveillance over the whole trade ledger: scalping verdicts per account and
symbol (each login treated like an uploaded statement), by business day,
per-account summaries, price retracement, copy-trading groups and daily
approximate statistics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesight.functions.columns import business_day, hold_seconds
from tradesight.operators import linking, markouts, scalping
from tradesight.operators import retracement as retr
from tradesight.operators import trades as trade_ops
from tradesight.params import StrategyWindow
from tradesight.sources.tables import read_table

STRATEGY = StrategyWindow()

LEDGER_READ = ["ticket", "login", "symbol", "cmd", "open_time", "close_time", "profit_usd"]


def market_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buy/sell trades with ``hold_seconds`` from the times (0 when negative or unknown)."""
    trades = trade_ops.market_trades(read_table(spark, data_dir, "trade_ledger", LEDGER_READ))
    rows = trade_ops.distinct_tickets(trades)
    return rows.select("ticket", "login", "symbol", "close_time", F.col("profit_usd").alias("profit"),
                       hold_seconds(F.col("open_time"), F.col("close_time")).alias("hold_seconds"))


LEDGER_VERDICT_COLUMNS = ["login", *scalping.VERDICT_COLUMNS, "risk_rank"]


def ledger_scalping_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which account and symbol pairs scalp, judged over all stored trades."""
    return scalping.scalping_report(market_holds(spark, data_dir), ["login"]).select(*LEDGER_VERDICT_COLUMNS)


def ledger_scalping_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scalping verdict per business day, login and symbol, to see when scalping began."""
    rows = market_holds(spark, data_dir).withColumn("business_day", business_day(F.col("close_time")))
    out = scalping.scalping_report(rows, ["business_day", "login"], ranked=False)
    return out.select("business_day", "login", "symbol", "total_trades", "short_trades_2m", "total_profit",
                      "trades_2m_percent", "profit_2m_percent", "has_1m_big_win", "is_scalping", "reason")


def scalping_accounts_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per account: how many of its symbols break each rule."""
    v = ledger_scalping_verdicts(spark, data_dir)
    return v.groupBy("login").agg(
        F.count(F.lit(1)).alias("symbols_traded"),
        F.count_if(F.col("is_scalping")).alias("scalping_symbols"),
        F.count_if(F.col("reason").isin("A", "A+B")).alias("rule_a_symbols"),
        F.count_if(F.col("reason").isin("B", "A+B")).alias("rule_b_symbols"),
        F.sum("total_profit").cast("decimal(28,2)").alias("total_profit"),
    ).withColumn("is_scalper", F.col("scalping_symbols") > 0)


def scalping_rule_sweep(spark: SparkSession, data_dir: str, short_seconds: tuple[int, ...] = (60, 120, 180),
                        count_shares: tuple[str, ...] = ("0.10", "0.20", "0.30"),
                        profit_shares: tuple[str, ...] = ("0.05", "0.10", "0.20")) -> DataFrame:
    """How many accounts each setting of the scalping thresholds would flag, to tune the rules before they are applied."""
    return scalping.rule_sweep(market_holds(spark, data_dir), "login", short_seconds, count_shares, profit_shares)


def entry_markouts(spark: SparkSession, data_dir: str, horizons: tuple[int, ...] = (1, 5, 15)) -> DataFrame:
    """How far prices moved in each account's favour some minutes after it opened trades (a sign of late quotes)."""
    trades = trade_ops.market_trades(read_table(spark, data_dir, "trade_ledger", ["ticket", "login", "symbol", "cmd", "open_time", "open_price"]))
    trades = trade_ops.distinct_tickets(trades.where(F.col("open_time").isNotNull() & (F.col("open_price") > 0)))
    return markouts.entry_markouts(trades, read_table(spark, data_dir, "price_bars", ["symbol", "bar_time", "open"]),
                                   read_table(spark, data_dir, "symbol_specs", ["symbol", "bar_symbol"]), horizons)


def ledger_side_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy against sell activity and profit shares per account and symbol over the whole ledger."""
    trades = trade_ops.market_trades(read_table(spark, data_dir, "trade_ledger",
                                                ["ticket", "login", "symbol", "cmd", "lots", "profit_usd"]))
    rows = trade_ops.distinct_tickets(trades).select(
        "login", "symbol", F.when(F.col("cmd") == 0, "buy").otherwise("sell").alias("side"),
        F.col("lots").alias("volume"), F.col("profit_usd").alias("profit"))
    return scalping.side_stats(rows, ["login"])


def first_business_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the business group of its earliest trade row, and its number of groups."""
    trades = read_table(spark, data_dir, "trade_ledger", ["ticket", "login", "close_time", "business_group"])
    return trade_ops.first_business_group(trades)


RETRACE_READ = ["ticket", "login", "symbol", "cmd", "open_time", "close_time", "open_price"]


def trade_retracement(spark: SparkSession, data_dir: str, buy_cmd: int = STRATEGY.buy_cmd) -> DataFrame:
    """Worst adverse move against every buy or sell trade while open, from minute bars."""
    trades = trade_ops.market_trades(read_table(spark, data_dir, "trade_ledger", RETRACE_READ))
    trades = trade_ops.distinct_tickets(trades.where(F.col("open_time").isNotNull()))
    bars = read_table(spark, data_dir, "price_bars", ["symbol", "bar_time", "low", "high"])
    out = retr.retracement(trades, bars, buy_cmd)
    return out.select("ticket", "login", "symbol", "cmd", "retracement", "n_bars")


def lot_size_stats(spark: SparkSession, data_dir: str, pattern: str = STRATEGY.pattern,
                   start: datetime = STRATEGY.start, end: datetime | None = STRATEGY.end,
                   buy_cmd: int = STRATEGY.buy_cmd) -> DataFrame:
    """Per lot size of the strategy's trades: count, profit, win rate and mean retracement."""
    trades = read_table(spark, data_dir, "trade_ledger")
    ea = trade_ops.ea_trades(trades, pattern, start, end)
    bars = read_table(spark, data_dir, "price_bars", ["symbol", "bar_time", "low", "high"])
    if end is not None:  # no trade of the window is open later
        bars = bars.where(F.col("bar_time") <= F.lit(end))
    with_retr = retr.retracement(ea, bars, buy_cmd)
    return with_retr.groupBy("lots").agg(
        F.count("profit").alias("trade_count"),
        F.sum("profit").cast("decimal(28,2)").alias("total_profit"),
        F.avg(F.col("profit").cast("double")).alias("avg_profit"),
        F.avg(F.col("retracement").cast("double")).alias("avg_retracement"),
        (F.count_if(F.col("profit") > 0) / F.count(F.lit(1))).alias("win_rate"),
    )


def copy_trading_groups(spark: SparkSession, data_dir: str, min_pairs: int = 5, max_gap_seconds: int = 2) -> DataFrame:
    """Groups of accounts that repeatedly open the same trade within two seconds of each other."""
    trades = trade_ops.market_trades(
        read_table(spark, data_dir, "trade_ledger", ["ticket", "login", "symbol", "cmd", "open_time"]))
    trades = trade_ops.distinct_tickets(trades.where(F.col("open_time").isNotNull()))
    return linking.copy_trading_groups(trades, min_pairs, max_gap_seconds)


def approx_hold_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile hold per symbol and business day.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error about n / accuracy) and merges summaries map-side, so a busy
    symbol-day costs no more memory than a quiet one.
    """
    trades = trade_ops.market_trades(
        read_table(spark, data_dir, "trade_ledger", ["ticket", "symbol", "cmd", "open_time", "close_time"]))
    rows = trade_ops.distinct_tickets(trades.where(F.col("open_time").isNotNull()))
    rows = rows.select("symbol", business_day(F.col("close_time")).alias("business_day"),
                       hold_seconds(F.col("open_time"), F.col("close_time")).alias("hold"))
    q = F.percentile_approx("hold", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("business_day", "symbol").agg(F.count(F.lit(1)).alias("n_trades"), q.alias("q"))
    return out.select("business_day", "symbol", "n_trades", F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))


def approx_daily_distinct_traders(spark: SparkSession, data_dir: str, lg_nom_entries: int = 14) -> DataFrame:
    """Approximate distinct trading accounts per symbol and business day.

    A theta sketch per group is exact up to 2^lg_nom_entries distinct logins
    (16384 at the default) and estimates beyond with about 0.8% standard error; copies
    of a row cannot change it, so no de-duplication shuffle is needed.
    """
    trades = trade_ops.market_trades(read_table(spark, data_dir, "trade_ledger", ["login", "symbol", "cmd", "close_time"]))
    rows = trades.select("symbol", "login", business_day(F.col("close_time")).alias("business_day"))
    out = rows.groupBy("business_day", "symbol").agg(F.theta_sketch_agg("login", lg_nom_entries).alias("sk"))
    return out.select("business_day", "symbol", F.theta_sketch_estimate("sk").cast("bigint").alias("traders"))


_HOLDS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trade_ledger WHERE cmd IN (0, 1)),
h AS (
  SELECT login, symbol, close_time, profit_usd AS profit,
         CASE WHEN open_time IS NULL THEN 0
              ELSE greatest((epoch_us(close_time) - epoch_us(open_time)) // 1000000, 0) END AS hold
  FROM t
)"""


def _verdict_sql(keys: str, cent_keys: str) -> str:
    return _HOLDS_SQL + f""",
g AS (
  SELECT {keys}, symbol, COUNT(*) AS total_trades, COUNT(*) FILTER (WHERE hold < 120) AS short_trades_2m,
         COUNT(*) FILTER (WHERE hold < 60) AS short_trades_1m,
         CAST(COALESCE(SUM(profit), 0) AS DECIMAL(28,2)) AS total_profit,
         CAST(COALESCE(SUM(profit) FILTER (WHERE hold < 120), 0) AS DECIMAL(28,2)) AS trades_2m_profit,
         MAX(profit) FILTER (WHERE hold < 60) AS mx
  FROM hk GROUP BY ALL
),
c AS (SELECT *, bool_or(COALESCE(contains(lower(symbol), 'cent'), false)) OVER (PARTITION BY {cent_keys}) AS is_cent FROM g),
r AS (
  SELECT *, short_trades_2m / total_trades AS trades_2m_percent,
         CASE WHEN total_profit <> 0 THEN CAST(trades_2m_profit AS DOUBLE) / CAST(total_profit AS DOUBLE)
              WHEN trades_2m_profit > 0 THEN 'inf'::DOUBLE WHEN trades_2m_profit < 0 THEN '-inf'::DOUBLE ELSE 0.0 END
           AS profit_2m_percent,
         COALESCE(mx > CASE WHEN is_cent THEN 20000 ELSE 200 END, false) AS has_1m_big_win
  FROM c
),
v AS (
  SELECT *, (short_trades_2m > 0 AND trades_2m_percent >= 0.2 AND profit_2m_percent >= 0.1) AS rule_a FROM r
),
w AS (
  SELECT *, (rule_a OR has_1m_big_win) AS is_scalping,
         CASE WHEN rule_a AND has_1m_big_win THEN 'A+B' WHEN rule_a THEN 'A' WHEN has_1m_big_win THEN 'B' ELSE '' END AS reason
  FROM v
)"""


LEDGER_SCALPING_VERDICTS_SQL = _verdict_sql("login", "login").replace("FROM hk", "FROM h") + """
SELECT login, symbol, total_trades, short_trades_2m, short_trades_1m, total_profit, trades_2m_profit,
       trades_2m_percent, profit_2m_percent, has_1m_big_win, is_scalping, reason,
       CAST(ROW_NUMBER() OVER (PARTITION BY login ORDER BY is_scalping DESC, trades_2m_percent DESC,
                               profit_2m_percent DESC, symbol ASC NULLS LAST) AS INT) AS risk_rank
FROM w"""

LEDGER_SCALPING_DAILY_SQL = _verdict_sql("business_day, login", "business_day, login").replace(
    "FROM hk", "FROM (SELECT *, CAST(close_time - INTERVAL 9 HOUR AS DATE) AS business_day FROM h) hk") + """
SELECT business_day, login, symbol, total_trades, short_trades_2m, total_profit, trades_2m_percent,
       profit_2m_percent, has_1m_big_win, is_scalping, reason
FROM w"""

SCALPING_ACCOUNTS_SUMMARY_SQL = _verdict_sql("login", "login").replace("FROM hk", "FROM h") + """
SELECT login, COUNT(*) AS symbols_traded, COUNT(*) FILTER (WHERE is_scalping) AS scalping_symbols,
       COUNT(*) FILTER (WHERE reason IN ('A', 'A+B')) AS rule_a_symbols,
       COUNT(*) FILTER (WHERE reason IN ('B', 'A+B')) AS rule_b_symbols,
       CAST(SUM(total_profit) AS DECIMAL(28,2)) AS total_profit, COUNT(*) FILTER (WHERE is_scalping) > 0 AS is_scalper
FROM w GROUP BY login"""

SCALPING_RULE_SWEEP_SQL = _HOLDS_SQL + """,
g AS (
  SELECT login, symbol, s, COUNT(*) AS n, COUNT(*) FILTER (hold < s) AS short, COALESCE(SUM(profit), 0) AS total,
         COALESCE(SUM(profit) FILTER (hold < s), 0) AS part, MAX(profit) FILTER (hold < 60) AS mx
  FROM h, (SELECT UNNEST([60, 120, 180]) AS s) GROUP BY ALL
),
c AS (SELECT *, bool_or(contains(lower(symbol), 'cent')) OVER (PARTITION BY login) AS is_cent FROM g),
v AS (
  SELECT *, short > 0 AND short / n >= a AND b <= CASE WHEN total <> 0 THEN CAST(part AS DOUBLE) / CAST(total AS DOUBLE)
              WHEN part > 0 THEN 'inf'::DOUBLE WHEN part < 0 THEN '-inf'::DOUBLE ELSE 0.0 END AS rule_a,
         COALESCE(mx > CASE WHEN is_cent THEN 20000 ELSE 200 END, false) AS rule_b
  FROM c, (SELECT UNNEST([0.1::DOUBLE, 0.2, 0.3]) AS a), (SELECT UNNEST([0.05::DOUBLE, 0.1, 0.2]) AS b)
)
SELECT s AS short_seconds, CAST(a AS DECIMAL(3,2)) AS count_share, CAST(b AS DECIMAL(3,2)) AS profit_share,
       COUNT(*) FILTER (rule_a) AS rule_a_pairs, COUNT(*) FILTER (rule_a OR rule_b) AS flagged_pairs,
       COUNT(DISTINCT login) FILTER (rule_a OR rule_b) AS flagged_logins,
       CAST(COALESCE(SUM(total) FILTER (rule_a OR rule_b), 0) AS DECIMAL(28,2)) AS flagged_profit
FROM v GROUP BY ALL"""

ENTRY_MARKOUTS_SQL = """
WITH t AS (
  SELECT DISTINCT ticket, login, cmd, open_time, open_price, bar_symbol FROM trade_ledger JOIN symbol_specs USING (symbol)
  WHERE cmd IN (0, 1) AND open_time IS NOT NULL AND open_price > 0
),
p AS (
  SELECT t.ticket, t.login, t.cmd, t.open_price, h, arg_max(b.open, b.bar_time) AS later
  FROM t JOIN price_bars b ON b.symbol = t.bar_symbol AND b.bar_time > t.open_time AND b.bar_time <= t.open_time + INTERVAL 15 MINUTE
  JOIN (SELECT UNNEST([1, 5, 15]) AS h) ON b.bar_time <= t.open_time + to_minutes(h) GROUP BY ALL
),
m AS (SELECT login, h, (CASE WHEN cmd = 0 THEN 1 ELSE -1 END) * CAST(later - open_price AS DOUBLE) / CAST(open_price AS DOUBLE) * 10000 AS bp FROM p)
SELECT login, CAST(h AS INT) AS horizon_minutes, COUNT(*) AS trades, AVG(bp) AS avg_move_bp, COUNT(*) FILTER (bp > 0) / COUNT(*) AS favourable_share
FROM m GROUP BY ALL"""

FIRST_BUSINESS_GROUP_SQL = """
WITH t AS (SELECT DISTINCT ticket, login, close_time, business_group FROM trade_ledger),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY login ORDER BY close_time, ticket) AS rn FROM t)
SELECT login, MAX(CASE WHEN rn = 1 THEN business_group END) AS business_group, COUNT(DISTINCT business_group) AS n_groups
FROM r GROUP BY login"""

_RETRACE_SQL = """
retr AS (
  SELECT t.ticket, t.login, t.symbol, t.cmd,
         CAST(COALESCE(CASE WHEN t.cmd = 0 THEN t.open_price - MIN(b.low) ELSE MAX(b.high) - t.open_price END, 0)
              AS DECIMAL(18,5)) AS retracement,
         COUNT(b.bar_time) AS n_bars
  FROM t LEFT JOIN price_bars b
    ON b.symbol = t.symbol AND b.bar_time >= t.open_time AND b.bar_time <= t.close_time
  GROUP BY t.ticket, t.login, t.symbol, t.cmd, t.open_price
)"""

TRADE_RETRACEMENT_SQL = """
WITH t AS (SELECT DISTINCT ticket, login, symbol, cmd, open_time, close_time, open_price FROM trade_ledger
           WHERE cmd IN (0, 1) AND open_time IS NOT NULL),""" + _RETRACE_SQL + "\nSELECT * FROM retr"

LOT_SIZE_STATS_SQL = """
WITH t AS (SELECT DISTINCT ticket, login, symbol, cmd, open_time, close_time, open_price, lots, profit_usd AS profit
           FROM trade_ledger
           WHERE close_time >= TIMESTAMP '2026-03-09 09:00:00' AND close_time <= TIMESTAMP '2026-03-23 09:00:00'
             AND comment ILIKE '星轨%'),""" + _RETRACE_SQL + """
SELECT t.lots, COUNT(t.profit) AS trade_count, CAST(SUM(t.profit) AS DECIMAL(28,2)) AS total_profit,
       AVG(CAST(t.profit AS DOUBLE)) AS avg_profit, AVG(CAST(r.retracement AS DOUBLE)) AS avg_retracement,
       COUNT(*) FILTER (WHERE t.profit > 0) / COUNT(*) AS win_rate
FROM t JOIN retr r ON t.ticket = r.ticket GROUP BY t.lots"""

APPROX_DAILY_DISTINCT_TRADERS_SQL = """
SELECT CAST(close_time - INTERVAL 9 HOUR AS DATE) AS business_day, symbol, COUNT(DISTINCT login) AS traders
FROM trade_ledger WHERE cmd IN (0, 1) GROUP BY ALL"""

# The exact rank ceil(q n) of each quantile, as the approximate one is checked against.
APPROX_HOLD_QUANTILES_SQL = """
WITH t AS (SELECT DISTINCT ticket, symbol, open_time, close_time FROM trade_ledger WHERE cmd IN (0, 1) AND open_time IS NOT NULL),
h AS (SELECT CAST(close_time - INTERVAL 9 HOUR AS DATE) AS business_day, symbol,
             greatest((epoch_us(close_time) - epoch_us(open_time)) // 1000000, 0) AS hold FROM t),
g AS (SELECT business_day, symbol, COUNT(*) AS n_trades, list_sort(list(hold)) AS xs FROM h GROUP BY ALL)
SELECT business_day, symbol, n_trades,
       xs[greatest(CAST(ceil(0.5 * n_trades) AS BIGINT), 1)] AS p50,
       xs[greatest(CAST(ceil(0.9 * n_trades) AS BIGINT), 1)] AS p90,
       xs[greatest(CAST(ceil(0.99 * n_trades) AS BIGINT), 1)] AS p99
FROM g"""


LEDGER_SIDE_SHARES_SQL = """
WITH t AS (SELECT DISTINCT ticket, login, symbol, cmd, lots, profit_usd FROM trade_ledger WHERE cmd IN (0, 1)),
g AS (
  SELECT login, symbol, COUNT(*) FILTER (WHERE cmd = 0) AS trades_long, COUNT(*) FILTER (WHERE cmd = 1) AS trades_short,
         COUNT(*) AS n,
         CAST(COALESCE(SUM(profit_usd) FILTER (WHERE cmd = 0), 0) AS DECIMAL(28,2)) AS total_profit_long,
         CAST(COALESCE(SUM(profit_usd) FILTER (WHERE cmd = 1), 0) AS DECIMAL(28,2)) AS total_profit_short,
         CAST(COALESCE(SUM(lots) FILTER (WHERE cmd = 0 AND profit_usd > 0), 0) AS DECIMAL(28,2)) AS profit_volume_long,
         CAST(COALESCE(SUM(lots) FILTER (WHERE cmd = 1 AND profit_usd > 0), 0) AS DECIMAL(28,2)) AS profit_volume_short,
         COALESCE(SUM(profit_usd), 0) AS total
  FROM t GROUP BY login, symbol
)
SELECT login, symbol, trades_long, trades_short, total_profit_long, total_profit_short, profit_volume_long,
       profit_volume_short, trades_long / n AS trades_long_percent, trades_short / n AS trades_short_percent,
       CASE WHEN total <> 0 THEN CAST(total_profit_long AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0.0 END AS profit_long_percent,
       CASE WHEN total <> 0 THEN CAST(total_profit_short AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0.0 END AS profit_short_percent
FROM g"""
