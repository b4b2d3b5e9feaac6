"""Strategy (EA) tracking: trades of an automated strategy, found by order comment,
its accounts' leaderboards, and the deposits and withdrawals of those accounts.

Each job takes a Spark session and the folder holding the tables; parameters
default to those of the daily tracking run (see ``tradesight.params``).
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesight.functions.columns import like
from tradesight.operators import cash as cash_ops
from tradesight.operators import drawdown, ranking, spelling
from tradesight.operators import trades as trade_ops
from tradesight.params import StrategyWindow
from tradesight.session import run_dir, stage
from tradesight.sources import sinks
from tradesight.sources.tables import read_table, scan_monthly_trades

DEFAULT = StrategyWindow()

TRADE_READ = ["ticket", "login", "open_time", "cmd", "symbol", "lots", "open_price", "close_time", "close_price",
              "business_group", "profit_usd", "comment"]


def load_trades(spark: SparkSession, data_dir: str, stored_trades: str | None = None,
                start: datetime = DEFAULT.start, end: datetime | None = DEFAULT.end) -> DataFrame:
    """Trades for a window: from month-partitioned storage when given (reading
    every month the window touches), else from the raw ledger table."""
    if stored_trades:
        return scan_monthly_trades(spark, stored_trades, start, end, TRADE_READ)
    return read_table(spark, data_dir, "trade_ledger", TRADE_READ)


def load_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return cash_ops.movements(read_table(spark, data_dir, "cash_deposits"), read_table(spark, data_dir, "cash_withdrawals"))


def ea_trades(spark: SparkSession, data_dir: str, pattern: str = DEFAULT.pattern, start: datetime = DEFAULT.start,
              end: datetime | None = DEFAULT.end, stored_trades: str | None = None) -> DataFrame:
    """Trades whose comment matches the strategy pattern (case ignored), closed in the window."""
    return trade_ops.ea_trades(load_trades(spark, data_dir, stored_trades, start, end), pattern, start, end)


def ea_login_summary(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Per strategy account: lots, profit, trade count, and the group of its earliest trade."""
    return trade_ops.login_summary(ea_trades(spark, data_dir, **kw))


def _board(summary: DataFrame, by: str, n: int) -> DataFrame:
    board = ranking.top_n(summary, [F.col(by).desc_nulls_last(), F.col("login").asc()], n)
    return board.select(F.col("rank").cast("int"), "login", "total_lots", "total_profit", "trade_count", "business_group")


def _stored_board(spark: SparkSession, board: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    board = stage(board)
    sinks.sink_csv(board, f"{out_dir or run_dir(spark, name)}/{name}.csv")
    return board


def ea_top_lots(spark: SparkSession, data_dir: str, n: int = DEFAULT.top_n, out_dir: str | None = None, **kw) -> DataFrame:
    """The n strategy accounts with the most lots, written as a CSV leaderboard."""
    return _stored_board(spark, _board(ea_login_summary(spark, data_dir, **kw), "total_lots", n), "ea_top_lots", out_dir)


def ea_top_profit(spark: SparkSession, data_dir: str, n: int = DEFAULT.top_n, out_dir: str | None = None, **kw) -> DataFrame:
    """The n strategy accounts with the highest profit, written as a CSV leaderboard."""
    return _stored_board(spark, _board(ea_login_summary(spark, data_dir, **kw), "total_profit", n), "ea_top_profit", out_dir)


def ea_trade_totals(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return trade_ops.trade_totals(ea_trades(spark, data_dir, **kw))


def ea_cashflows(spark: SparkSession, data_dir: str, pattern: str = DEFAULT.pattern, start: datetime = DEFAULT.start,
                 end: datetime | None = DEFAULT.end, account_type: int = DEFAULT.account_type,
                 stored_trades: str | None = None) -> DataFrame:
    """Deposits and withdrawals in the window of the accounts that traded the strategy."""
    logins = ea_trades(spark, data_dir, pattern, start, end, stored_trades).select("login")
    return cash_ops.cashflows_of_logins(load_movements(spark, data_dir), logins, account_type, start, end)


def ea_cash_totals(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return cash_ops.cash_totals(ea_cashflows(spark, data_dir, **kw))


def ea_net_funding(spark: SparkSession, data_dir: str, pattern: str = DEFAULT.pattern, start: datetime = DEFAULT.start,
                   end: datetime | None = DEFAULT.end, account_type: int = DEFAULT.account_type) -> DataFrame:
    """Per strategy account: trading profit against cash deposited and withdrawn.

    Both sides are aggregated per login before the join, so the join sees one
    row per login on each side.
    """
    rows = ea_trades(spark, data_dir, pattern, start, end)
    profit = rows.groupBy("login").agg(F.sum("profit").alias("trade_profit"))
    flows = cash_ops.cashflows_of_logins(load_movements(spark, data_dir), rows.select("login"), account_type, start, end)
    cash = cash_ops.cash_by_login(flows)
    joined = profit.join(cash, "login", "left")
    dep = F.coalesce(F.col("deposits"), F.lit(0))
    wd = F.coalesce(F.col("withdrawals"), F.lit(0))
    return joined.select(
        "login",
        F.col("trade_profit").cast("decimal(28,2)").alias("trade_profit"),
        dep.cast("decimal(28,2)").alias("deposits"),
        wd.cast("decimal(28,2)").alias("withdrawals"),
        (dep - wd).cast("decimal(28,2)").alias("net_funding"),
    )


def account_commented_trades(spark: SparkSession, data_dir: str, login: int = DEFAULT.login,
                             start: datetime = DEFAULT.start, end: datetime | None = DEFAULT.end) -> DataFrame:
    """One account's trades with any comment, for tracking a single strategy account."""
    trades = read_table(spark, data_dir, "trade_ledger", TRADE_READ)
    return trade_ops.account_commented_trades(trades, login, start, end)


def account_cashflows(spark: SparkSession, data_dir: str, login: int = DEFAULT.login,
                      account_type: int = DEFAULT.account_type, start: datetime = DEFAULT.start,
                      end: datetime | None = DEFAULT.end) -> DataFrame:
    """One account's deposits and withdrawals of one account type, whether or not it traded."""
    return cash_ops.account_cashflows(load_movements(spark, data_dir), login, account_type, start, end)


def ea_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business day and strategy (the first word of the comment): logins, trades, lots, profit."""
    return trade_ops.ea_daily_activity(read_table(spark, data_dir, "trade_ledger"))


def strategy_drawdown(spark: SparkSession, data_dir: str, pattern: str = DEFAULT.pattern, buy_cmd: int = DEFAULT.buy_cmd) -> DataFrame:
    """Per strategy account and business day, the worst running loss of its open trades, from minute bars."""
    trades = trade_ops.market_trades(read_table(spark, data_dir, "trade_ledger", [
        "ticket", "login", "symbol", "cmd", "lots", "open_time", "close_time", "open_price", "comment"]))
    mine = trades.where(F.col("open_time").isNotNull() & like(F.col("comment"), pattern)).drop("comment")
    return drawdown.worst_running_loss(
        trade_ops.distinct_tickets(mine), read_table(spark, data_dir, "price_bars", ["symbol", "bar_time", "low", "high"]),
        read_table(spark, data_dir, "symbol_specs", ["symbol", "bar_symbol", "lot_value"]), buy_cmd)


def ea_tracking_report(spark: SparkSession, data_dir: str, pattern: str = DEFAULT.pattern,
                       start: datetime = DEFAULT.start, end: datetime | None = DEFAULT.end,
                       account_type: int = DEFAULT.account_type, n: int = DEFAULT.top_n,
                       stored_trades: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The daily strategy tracking job.

    Selects the strategy trades once (staged as a table, so the leaderboards, totals
    and cash semi-join all reuse one scan), writes both leaderboards as CSV,
    stores the trade totals, cash movements and cash totals, and returns the
    two leaderboards as one table with a ``section`` column.
    """
    out = out_dir or run_dir(spark, "ea_tracking_report")
    rows = stage(ea_trades(spark, data_dir, pattern, start, end, stored_trades))
    summary = stage(trade_ops.login_summary(rows))
    by_lots = _board(summary, "total_lots", n)
    by_profit = _board(summary, "total_profit", n)
    sinks.sink_csv(by_lots, f"{out}/ea_top_lots.csv")
    sinks.sink_csv(by_profit, f"{out}/ea_top_profit.csv")
    sinks.sink_report(trade_ops.trade_totals(rows), f"{out}/trade_totals")
    flows = cash_ops.cashflows_of_logins(load_movements(spark, data_dir), rows.select("login"), account_type, start, end)
    flows = stage(flows)
    sinks.sink_report(flows, f"{out}/cashflows")
    sinks.sink_report(cash_ops.cash_totals(flows), f"{out}/cash_totals")
    report = by_lots.select(F.lit("top_lots").alias("section"), "*").unionByName(
        by_profit.select(F.lit("top_profit").alias("section"), "*"))
    sinks.sink_report(report, f"{out}/leaderboards")
    return sinks.read_stored(spark, f"{out}/leaderboards", report.schema)


def account_tracking_report(spark: SparkSession, data_dir: str, login: int | None = None, start: datetime = DEFAULT.start,
                            end: datetime | None = DEFAULT.end, account_type: int = DEFAULT.account_type,
                            out_dir: str | None = None) -> DataFrame:
    """The tracking report of single accounts: commented trades, deposits and withdrawals in the window.

    One row per account with such a trade or movement; with ``login``, exactly
    that account's row, with zeros if it has neither. The selected trades and
    movements are stored beside the summary, which is also written as CSV.
    """
    out = out_dir or run_dir(spark, "account_tracking_report")
    trades = stage(trade_ops.account_commented_trades(read_table(spark, data_dir, "trade_ledger", TRADE_READ), login, start, end))
    moves = load_movements(spark, data_dir)
    moves = moves if login is None else moves.where(F.col("login") == F.lit(login))
    flows = stage(cash_ops.distinct_movements(cash_ops.window_movements(moves, account_type, start, end)))
    sinks.sink_report(trades, f"{out}/trades")
    sinks.sink_report(flows, f"{out}/cashflows")
    traded = trades.groupBy("login").agg(F.sum("lots").alias("lots"), F.sum("profit").alias("profit"), F.count(F.lit(1)).alias("trades"))
    groups = trade_ops.first_business_group(trades).select("login", "business_group")
    summary = traded.join(groups, "login").join(cash_ops.cash_by_login(flows), "login", "full")
    if login is not None:
        summary = spark.range(1).select(F.lit(login).cast("bigint").alias("login")).join(summary, "login", "left")

    def total(column: str) -> F.Column:
        return F.coalesce(F.col(column), F.lit(0)).cast("decimal(28,2)")

    report = stage(summary.select(
        "login", "business_group", total("lots").alias("total_lots"), total("profit").alias("total_profit"),
        F.coalesce(F.col("trades"), F.lit(0)).cast("bigint").alias("trade_count"),
        total("deposits").alias("total_deposit"), total("withdrawals").alias("total_withdraw")))
    sinks.sink_csv(report, f"{out}/account_tracking.csv", single_file=False)
    return report


ACCOUNT_TRACKING_REPORT_SQL = """
WITH t AS (
  SELECT DISTINCT ticket, login, lots, profit_usd, close_time, business_group FROM trade_ledger
  WHERE close_time BETWEEN TIMESTAMP '2026-03-09 09:00:00' AND TIMESTAMP '2026-03-23 09:00:00' AND rtrim(comment, ' ') <> ''
),
a AS (
  SELECT login, SUM(lots) AS lots, SUM(profit_usd) AS profit, COUNT(*) AS n FROM t GROUP BY login
),
g AS (SELECT login, business_group FROM t QUALIFY ROW_NUMBER() OVER (PARTITION BY login ORDER BY close_time, ticket) = 1),
c AS (
  SELECT DISTINCT 'd' AS way, deposit_id AS id, login, usd_amount, account_type, completion_time FROM cash_deposits
  UNION ALL SELECT DISTINCT 'w', withdrawal_id, login, usd_amount, account_type, completion_time FROM cash_withdrawals
),
m AS (
  SELECT login, SUM(usd_amount) FILTER (way = 'd') AS d, SUM(usd_amount) FILTER (way = 'w') AS w FROM c
  WHERE account_type = 1 AND completion_time BETWEEN TIMESTAMP '2026-03-09 09:00:00' AND TIMESTAMP '2026-03-23 09:00:00'
  GROUP BY login
)
SELECT login, business_group, CAST(COALESCE(lots, 0) AS DECIMAL(28,2)) AS total_lots,
       CAST(COALESCE(profit, 0) AS DECIMAL(28,2)) AS total_profit, COALESCE(n, 0) AS trade_count,
       CAST(COALESCE(d, 0) AS DECIMAL(28,2)) AS total_deposit, CAST(COALESCE(w, 0) AS DECIMAL(28,2)) AS total_withdraw
FROM a FULL JOIN m USING (login) LEFT JOIN g USING (login)"""


# DuckDB statements of the same results over views named like the tables.
_EA_ROWS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trade_ledger),
ea AS (
  SELECT ticket, login, open_time, cmd, symbol, lots, open_price, close_time, close_price,
         business_group, profit_usd AS profit, comment
  FROM t
  WHERE close_time >= TIMESTAMP '2026-03-09 09:00:00' AND close_time <= TIMESTAMP '2026-03-23 09:00:00'
    AND comment ILIKE '星轨%'
)"""


# How comments that are no strategy names begin, in lower case and without blanks.
NOT_A_NAME = ("[", "so:", "from#", "copy:", "wdref", "cancelled", "deposit")


def strategy_spellings(spark: SparkSession, data_dir: str, pattern: str = DEFAULT.pattern) -> DataFrame:
    """Spellings of strategy names that probably mean the same strategy, to find trades that the tracking pattern misses.

    Letter case and white space don't tell names apart. ``family`` is the most
    traded spelling; ``tracked_trades`` counts what the pattern finds.
    """
    trades = trade_ops.distinct_tickets(read_table(spark, data_dir, "trade_ledger", ["ticket", "login", "comment"]).where(F.col("comment").isNotNull()))
    name = F.regexp_replace(F.lower("comment"), r"(?U)\s+", "")
    is_name = ~reduce(or_, (F.col("name").startswith(start) for start in NOT_A_NAME)) & (F.col("name") != "")
    per_login = trades.select(name.alias("name"), "login", like(F.col("comment"), pattern).alias("tracked")).where(is_name).groupBy("name", "login").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("tracked").alias("tracked"))
    names = per_login.groupBy("name").agg(F.sum("n").alias("trade_count"), F.count(F.lit(1)).alias("login_count"), F.sum("tracked").alias("tracked_trades"))
    return spelling.spelling_families(names).select("name", "family", "trade_count", "login_count", "tracked_trades")


EA_TRADES_SQL = _EA_ROWS_SQL + "\nSELECT * FROM ea"

_EA_SUMMARY_SQL = _EA_ROWS_SQL + """,
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY login ORDER BY close_time, ticket) AS rn FROM ea
),
summary AS (
  SELECT login, CAST(SUM(lots) AS DECIMAL(28,2)) AS total_lots, CAST(SUM(profit) AS DECIMAL(28,2)) AS total_profit,
         COUNT(comment) AS trade_count, MAX(CASE WHEN rn = 1 THEN business_group END) AS business_group
  FROM ranked GROUP BY login
)"""

EA_LOGIN_SUMMARY_SQL = _EA_SUMMARY_SQL + "\nSELECT * FROM summary"

EA_TOP_LOTS_SQL = _EA_SUMMARY_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_lots DESC NULLS LAST, login) AS INT) AS rank, *
FROM summary QUALIFY rank <= 30"""

EA_TOP_PROFIT_SQL = _EA_SUMMARY_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_profit DESC NULLS LAST, login) AS INT) AS rank, *
FROM summary QUALIFY rank <= 30"""

EA_TRACKING_REPORT_SQL = _EA_SUMMARY_SQL + """,
lots AS (SELECT 'top_lots' AS section, CAST(ROW_NUMBER() OVER (ORDER BY total_lots DESC NULLS LAST, login) AS INT) AS rank, *
         FROM summary QUALIFY rank <= 30),
prof AS (SELECT 'top_profit' AS section, CAST(ROW_NUMBER() OVER (ORDER BY total_profit DESC NULLS LAST, login) AS INT) AS rank, *
         FROM summary QUALIFY rank <= 30)
SELECT * FROM lots UNION ALL SELECT * FROM prof"""

EA_TRADE_TOTALS_SQL = _EA_ROWS_SQL + """
SELECT CAST(COALESCE(SUM(lots), 0) AS DECIMAL(28,2)) AS total_lots, CAST(COALESCE(SUM(profit), 0) AS DECIMAL(28,2)) AS total_profit,
       COUNT(*) AS trade_count, COUNT(DISTINCT login) AS login_count FROM ea"""

_MOVES_SQL = """
moves AS (
  SELECT DISTINCT 'deposit' AS direction, deposit_id AS movement_id, login, account_type, usd_amount, completion_time FROM cash_deposits
  UNION ALL
  SELECT DISTINCT 'withdrawal', withdrawal_id, login, account_type, usd_amount, completion_time FROM cash_withdrawals
)"""

_EA_FLOWS_SQL = _EA_ROWS_SQL + "," + _MOVES_SQL + """,
flows AS (
  SELECT * FROM moves
  WHERE account_type = 1 AND completion_time >= TIMESTAMP '2026-03-09 09:00:00' AND completion_time <= TIMESTAMP '2026-03-23 09:00:00'
    AND login IN (SELECT login FROM ea)
)"""

EA_CASHFLOWS_SQL = _EA_FLOWS_SQL + "\nSELECT * FROM flows"

EA_CASH_TOTALS_SQL = _EA_FLOWS_SQL + """
SELECT CAST(COALESCE(SUM(CASE WHEN direction = 'deposit' THEN usd_amount END), 0) AS DECIMAL(28,2)) AS total_deposit,
       CAST(COALESCE(SUM(CASE WHEN direction = 'withdrawal' THEN usd_amount END), 0) AS DECIMAL(28,2)) AS total_withdraw
FROM flows"""

EA_NET_FUNDING_SQL = _EA_FLOWS_SQL + """,
p AS (SELECT login, SUM(profit) AS trade_profit FROM ea GROUP BY login),
c AS (SELECT login, SUM(CASE WHEN direction = 'deposit' THEN usd_amount END) AS dep,
             SUM(CASE WHEN direction = 'withdrawal' THEN usd_amount END) AS wd FROM flows GROUP BY login)
SELECT p.login, CAST(trade_profit AS DECIMAL(28,2)) AS trade_profit,
       CAST(COALESCE(dep, 0) AS DECIMAL(28,2)) AS deposits, CAST(COALESCE(wd, 0) AS DECIMAL(28,2)) AS withdrawals,
       CAST(COALESCE(dep, 0) - COALESCE(wd, 0) AS DECIMAL(28,2)) AS net_funding
FROM p LEFT JOIN c ON p.login = c.login"""

ACCOUNT_COMMENTED_TRADES_SQL = """
SELECT DISTINCT ticket, login, open_time, cmd, symbol, lots, open_price, close_time, close_price,
       business_group, profit_usd AS profit, comment
FROM trade_ledger
WHERE login = 4900777 AND close_time >= TIMESTAMP '2026-03-09 09:00:00' AND close_time <= TIMESTAMP '2026-03-23 09:00:00'
  AND comment IS NOT NULL AND rtrim(comment, ' ') <> ''"""

ACCOUNT_CASHFLOWS_SQL = "WITH " + _MOVES_SQL + """
SELECT * FROM moves
WHERE login = 4900777 AND account_type = 1
  AND completion_time >= TIMESTAMP '2026-03-09 09:00:00' AND completion_time <= TIMESTAMP '2026-03-23 09:00:00'"""

EA_DAILY_ACTIVITY_SQL = """
WITH t AS (SELECT DISTINCT ticket, login, close_time, comment, lots, profit_usd FROM trade_ledger WHERE comment IS NOT NULL),
c AS (SELECT *, regexp_replace(lower(comment), '^\\s+|\\s+$', '', 'g') AS cleaned FROM t),
s AS (
  SELECT *, split_part(cleaned, ' ', 1) AS strategy FROM c
  WHERE cleaned <> '' AND NOT (starts_with(cleaned, '[') OR starts_with(cleaned, 'so:') OR starts_with(cleaned, 'from #')
    OR starts_with(cleaned, 'copy:') OR starts_with(cleaned, 'wd ref') OR starts_with(cleaned, 'cancelled')
    OR starts_with(cleaned, 'deposit'))
)
SELECT CAST(close_time - INTERVAL 9 HOUR AS DATE) AS business_day, strategy, COUNT(DISTINCT login) AS logins,
       COUNT(*) AS trade_count, CAST(SUM(lots) AS DECIMAL(28,2)) AS total_lots, CAST(SUM(profit_usd) AS DECIMAL(28,2)) AS total_profit
FROM s GROUP BY ALL"""

# Every trade valued at every minute it was open, which only small tables allow.
STRATEGY_DRAWDOWN_SQL = """
WITH t AS (
  SELECT DISTINCT ticket, login, cmd, open_time, close_time, open_price, bar_symbol, CAST(lots * lot_value AS DECIMAL(18,4)) AS size
  FROM trade_ledger JOIN symbol_specs USING (symbol)
  WHERE comment ILIKE '星轨%' AND cmd IN (0, 1) AND open_time IS NOT NULL
),
b AS (SELECT DISTINCT symbol, bar_time, low, high FROM price_bars),
m AS (SELECT DISTINCT s.bar_symbol, p.bar_time AS t FROM price_bars p, symbol_specs s),
g AS (SELECT m.bar_symbol, m.t, b.bar_time, b.low, b.high FROM m ASOF JOIN b ON m.bar_symbol = b.symbol AND m.t >= b.bar_time),
x AS (
  SELECT login, g.t, COUNT(*) AS n,
         SUM(CASE WHEN cmd = 0 THEN size * (low - open_price) ELSE size * (open_price - high) END) AS result
  FROM t JOIN g ON g.bar_symbol = t.bar_symbol AND g.t BETWEEN open_time AND close_time AND g.bar_time >= open_time
  GROUP BY ALL
)
SELECT CAST(t - INTERVAL 9 HOUR AS DATE) AS business_day, login,
       CAST(greatest(-MIN(result), 0) AS DECIMAL(28,2)) AS worst_loss, MAX(n) AS max_open_trades
FROM x GROUP BY ALL"""
