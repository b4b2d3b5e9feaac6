"""The scalping check: per-symbol hold statistics, rules A and B, and a risk rank.

Input is any table of trades carrying a statement key (an uploaded statement's
path, or a login when the whole ledger is judged), ``symbol``, ``hold_seconds``
and ``profit``. Rules:

* short trade: hold < 120 s; scalp: hold < 60 s;
* rule A: some short trade, short-trade share >= 0.2 and short-hold profit
  share >= 0.1 (the share is signed; 0/0 is 0 and x/0 is a signed infinity);
* rule B: a scalp with profit above 200, or above 20000 when any symbol of the
  statement mentions ``cent`` (a cent account states profit in cents).

Trades are first reduced to one row per (statement, symbol); the cent flag is
then a window over those few rows per statement, never over raw trades, so a
statement with a huge number of trades costs one partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradesight.functions.columns import signed_share
from tradesight.params import ScalpingRules

RULES = ScalpingRules()

VERDICT_COLUMNS = [
    "symbol", "total_trades", "short_trades_2m", "short_trades_1m", "total_profit", "trades_2m_profit",
    "trades_2m_percent", "profit_2m_percent", "has_1m_big_win", "is_scalping", "reason",
]


def cent_symbol(symbol) -> F.Column:
    return F.coalesce(F.lower(symbol).contains("cent"), F.lit(False))


def big_win_threshold(is_cent, rules: ScalpingRules = RULES) -> F.Column:
    return F.when(is_cent, F.lit(rules.cent_big_win).cast("decimal(18,2)")).otherwise(
        F.lit(rules.big_win).cast("decimal(18,2)"))


def symbol_stats(trades: DataFrame, keys: Sequence[str], rules: ScalpingRules = RULES) -> DataFrame:
    """Counts and sums per (keys, symbol), plus the largest scalp profit."""
    hold = F.col("hold_seconds")
    short = hold < rules.short_seconds
    scalp = hold < rules.scalp_seconds
    return trades.groupBy(*keys, "symbol").agg(
        F.count(F.lit(1)).alias("total_trades"),
        F.count_if(short).alias("short_trades_2m"),
        F.count_if(scalp).alias("short_trades_1m"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast("decimal(28,2)").alias("total_profit"),
        F.coalesce(F.sum(F.when(short, F.col("profit"))), F.lit(0)).cast("decimal(28,2)").alias("trades_2m_profit"),
        F.max(F.when(scalp, F.col("profit"))).alias("max_scalp_profit"),
    )


def symbol_volumes(trades: DataFrame, keys: Sequence[str], rules: ScalpingRules = RULES) -> DataFrame:
    """Lots, holding time and profit per lot by (keys, symbol); sums skip nulls and are 0 when empty."""

    def total(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(28,2)")

    sums = trades.groupBy(*keys, "symbol").agg(
        F.count(F.lit(1)).alias("total_trades"),
        F.coalesce(F.sum("hold_seconds"), F.lit(0)).cast("bigint").alias("total_holding_seconds"),
        total(F.col("profit")).alias("total_profit"),
        total(F.col("volume")).alias("total_lots"),
        total(F.when(F.col("hold_seconds") < rules.short_seconds, F.col("volume"))).alias("trades_2m_lots"),
        total(F.when(F.col("profit") > 0, F.col("volume"))).alias("profitable_lots"),
    )
    lots = F.col("total_lots").cast("double")
    return sums.withColumn("avg_holding_seconds", F.col("total_holding_seconds") / F.col("total_trades")).withColumn(
        "profit_per_lot", F.when(lots != 0, F.col("total_profit").cast("double") / lots))


def breaks_rule_a(short_trades: F.Column, trades_share: F.Column, profit_share: F.Column, least_trades, least_profit) -> F.Column:
    """Some short trade, and both shares at or above their thresholds (numbers or columns)."""
    return (short_trades > 0) & (trades_share >= least_trades) & (profit_share >= least_profit)


def verdicts(stats: DataFrame, statement_keys: Sequence[str], rules: ScalpingRules = RULES) -> DataFrame:
    """Apply both rules to per-symbol statistics of each statement."""
    is_cent = F.bool_or(cent_symbol(F.col("symbol"))).over(Window.partitionBy(*statement_keys))
    total = F.col("total_trades")
    short = F.col("short_trades_2m")
    out = (
        stats.withColumn("_cent", is_cent)
        .withColumn("trades_2m_percent", short.cast("double") / total.cast("double"))
        .withColumn("profit_2m_percent", signed_share(F.col("trades_2m_profit"), F.col("total_profit")))
        .withColumn("has_1m_big_win",
                    F.coalesce(F.col("max_scalp_profit") > big_win_threshold(F.col("_cent"), rules), F.lit(False)))
    )
    rule_a = breaks_rule_a(short, F.col("trades_2m_percent"), F.col("profit_2m_percent"), rules.count_share, rules.profit_share)
    rule_b = F.col("has_1m_big_win")
    return (
        out.withColumn("is_scalping", rule_a | rule_b)
        .withColumn("reason", F.when(rule_a & rule_b, "A+B").when(rule_a, "A").when(rule_b, "B").otherwise(""))
        .select(*statement_keys, *VERDICT_COLUMNS)
    )


def risk_order():
    return [
        F.col("is_scalping").desc(), F.col("trades_2m_percent").desc(), F.col("profit_2m_percent").desc(),
        F.col("symbol").asc_nulls_last(),
    ]


def with_risk_rank(verdict_rows: DataFrame, statement_keys: Sequence[str]) -> DataFrame:
    """Number symbols per statement from the riskiest (rows per statement are few)."""
    w = Window.partitionBy(*statement_keys).orderBy(*risk_order())
    return verdict_rows.withColumn("risk_rank", F.row_number().over(w).cast("int"))


def scalping_report(trades: DataFrame, statement_keys: Sequence[str], rules: ScalpingRules = RULES,
                    ranked: bool = True) -> DataFrame:
    out = verdicts(symbol_stats(trades, statement_keys, rules), statement_keys, rules)
    return with_risk_rank(out, statement_keys) if ranked else out


def side_stats(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Long (buy) against short (sell) counts, profits and shares per (keys, symbol)."""
    buy = F.col("side") == "buy"
    sell = F.col("side") == "sell"
    won = F.col("profit") > 0
    agg = trades.groupBy(*keys, "symbol").agg(
        F.count_if(buy).alias("trades_long"),
        F.count_if(sell).alias("trades_short"),
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum(F.when(buy, F.col("profit"))), F.lit(0)).cast("decimal(28,2)").alias("total_profit_long"),
        F.coalesce(F.sum(F.when(sell, F.col("profit"))), F.lit(0)).cast("decimal(28,2)").alias("total_profit_short"),
        F.coalesce(F.sum(F.when(buy & won, F.col("volume"))), F.lit(0)).cast("decimal(28,2)").alias("profit_volume_long"),
        F.coalesce(F.sum(F.when(sell & won, F.col("volume"))), F.lit(0)).cast("decimal(28,2)").alias("profit_volume_short"),
        F.coalesce(F.sum("profit"), F.lit(0)).alias("_total"),
    )
    n = F.col("_n").cast("double")
    total = F.col("_total").cast("double")

    def share(c: str) -> F.Column:
        return F.when(total != 0, F.col(c).cast("double") / total).otherwise(F.lit(0.0))

    return agg.select(
        *keys, "symbol", "trades_long", "trades_short", "total_profit_long", "total_profit_short",
        "profit_volume_long", "profit_volume_short",
        (F.col("trades_long") / n).alias("trades_long_percent"),
        (F.col("trades_short") / n).alias("trades_short_percent"),
        share("total_profit_long").alias("profit_long_percent"),
        share("total_profit_short").alias("profit_short_percent"),
    )


def profit_share_slices(shares: DataFrame) -> DataFrame:
    """Pie-chart data: each side's absolute profit over the sum of both, with captions.

    Shares print rounded half up to one decimal, amounts with two decimals.
    """
    long_abs = F.abs(F.col("total_profit_long"))
    short_abs = F.abs(F.col("total_profit_short"))
    abs_sum = long_abs + short_abs
    no_data = abs_sum == 0
    long_slice = F.when(no_data, F.lit(0.0)).otherwise(long_abs.cast("double") / abs_sum.cast("double"))
    short_slice = F.when(no_data, F.lit(0.0)).otherwise(short_abs.cast("double") / abs_sum.cast("double"))

    def label(side: str, slice_col, amount) -> F.Column:
        pct = F.format_string("%.1f", F.round(slice_col * 100, 1))
        return F.concat(F.lit(f"{side} "), pct, F.lit("% ("), amount.cast("decimal(28,2)").cast("string"), F.lit(")"))

    return shares.select(
        "path", "symbol",
        long_slice.alias("long_slice"), short_slice.alias("short_slice"), no_data.alias("no_data"),
        label("Long", long_slice, F.col("total_profit_long")).alias("long_label"),
        label("Short", short_slice, F.col("total_profit_short")).alias("short_label"),
        F.coalesce(F.col("symbol"), F.lit("")).alias("caption"),
    )


SWEEP_COLUMNS = ["short_seconds", "count_share", "profit_share"]


def rule_sweep(trades: DataFrame, account: str, short_seconds: Sequence[int], count_shares: Sequence[str], profit_shares: Sequence[str],
               rules: ScalpingRules = RULES) -> DataFrame:
    """How many accounts every combination of rule A's thresholds would flag; one row per combination.

    The trades are read once: each (account, symbol) gets its short-hold figures
    for every ``short_seconds``, and only those few rows meet the combinations.
    The other thresholds are those of ``rules``.
    """

    def literals(values: Sequence, kind: str) -> F.Column:
        return F.array(*[F.lit(v).cast(kind) for v in values])

    settings = trades.sparkSession.range(1)
    for name, values, kind in zip(SWEEP_COLUMNS, (short_seconds, count_shares, profit_shares), ("int", "decimal(3,2)", "decimal(3,2)"), strict=True):
        settings = settings.withColumn(name, F.explode(literals(values, kind)))
    hold, profit = F.col("hold_seconds"), F.col("profit")
    by_seconds = [F.struct(F.lit(s).alias("short_seconds"), F.count_if(hold < s).alias("short_trades"),
                           F.coalesce(F.sum(F.when(hold < s, profit)), F.lit(0)).cast("decimal(28,2)").alias("short_profit")) for s in short_seconds]
    pairs = trades.groupBy(account, "symbol").agg(
        F.count(F.lit(1)).alias("total_trades"), F.coalesce(F.sum("profit"), F.lit(0)).cast("decimal(28,2)").alias("total_profit"),
        F.max(F.when(hold < rules.scalp_seconds, profit)).alias("max_scalp_profit"), F.array(*by_seconds).alias("by_seconds"))
    is_cent = F.bool_or(cent_symbol(F.col("symbol"))).over(Window.partitionBy(account))
    rule_b = F.coalesce(F.col("max_scalp_profit") > big_win_threshold(is_cent, rules), F.lit(False))
    shares = pairs.withColumn("rule_b", rule_b).select(account, "total_trades", "total_profit", "rule_b", F.inline("by_seconds")).select(
        account, "total_profit", "rule_b", "short_seconds", "short_trades",
        (F.col("short_trades").cast("double") / F.col("total_trades").cast("double")).alias("trades_part"),
        signed_share(F.col("short_profit"), F.col("total_profit")).alias("profit_part"))
    tried = shares.withColumn("count_share", F.explode(literals(count_shares, "decimal(3,2)"))).withColumn(
        "profit_share", F.explode(literals(profit_shares, "decimal(3,2)")))
    rule_a = breaks_rule_a(F.col("short_trades"), F.col("trades_part"), F.col("profit_part"),
                           F.col("count_share").cast("double"), F.col("profit_share").cast("double"))
    judged = tried.withColumn("rule_a", rule_a).withColumn("flagged", F.col("rule_a") | F.col("rule_b"))
    # Accounts first, so that counting distinct accounts is a plain count.
    per_account = judged.groupBy(*SWEEP_COLUMNS, account).agg(
        F.count_if("rule_a").alias("rule_a"), F.count_if("flagged").alias("flagged"), F.sum(F.when(F.col("flagged"), F.col("total_profit"))).alias("profit"))
    counts = per_account.groupBy(*SWEEP_COLUMNS).agg(
        F.sum("rule_a").alias("rule_a"), F.sum("flagged").alias("flagged"), F.count_if(F.col("flagged") > 0).alias("accounts"), F.sum("profit").alias("profit"))
    zero = lambda column, kind: F.coalesce(F.col(column), F.lit(0)).cast(kind)
    return settings.join(counts, SWEEP_COLUMNS, "left").select(
        *SWEEP_COLUMNS, zero("rule_a", "bigint").alias("rule_a_pairs"), zero("flagged", "bigint").alias("flagged_pairs"),
        zero("accounts", "bigint").alias("flagged_logins"), zero("profit", "decimal(28,2)").alias("flagged_profit"))
