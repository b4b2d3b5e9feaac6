"""How accounts behave over time: changes of style, and what a scalping flag says about later profit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradesight.functions.columns import business_day
from tradesight.operators import scalping, style
from tradesight.params import ScalpingRules
from tradesight.plans.surveillance import market_holds
from tradesight.session import stage

RULES = ScalpingRules()


def style_changes(spark: SparkSession, data_dir: str, min_days: int = 5) -> DataFrame:
    """When each account changed its trading style, judged by the daily share of its trades that were held only briefly."""
    days = market_holds(spark, data_dir).groupBy("login", business_day(F.col("close_time")).alias("business_day")).agg(
        (F.count_if(F.col("hold_seconds") < RULES.short_seconds) / F.count(F.lit(1))).alias("share"))
    return style.change_points(days, min_days)


def flagged_before(stats: DataFrame, rules: ScalpingRules = RULES) -> DataFrame:
    """(login, business_day): logins that their trades of earlier days mark as scalpers, for each day on which they trade.

    ``stats``: ``scalping.symbol_stats`` by login, business_day and symbol. Every
    trading day of a login meets each symbol it ever traded, and running sums over
    the days before it stand in for the trades.
    """
    grid = stats.select("login", "business_day").distinct().join(stats.select("login", "symbol").distinct(), "login")
    before = Window.partitionBy("login", "symbol").orderBy("business_day").rowsBetween(Window.unboundedPreceding, -1)
    sums = {c: F.sum(c).over(before) for c in ("total_trades", "short_trades_2m", "short_trades_1m")}
    sums |= {c: F.sum(c).over(before).cast("decimal(28,2)") for c in ("total_profit", "trades_2m_profit")}
    past = grid.join(stats, ["login", "business_day", "symbol"], "left").select(
        "login", "business_day", "symbol", *[value.alias(name) for name, value in sums.items()], F.max("max_scalp_profit").over(before).alias("max_scalp_profit"))
    judged = scalping.verdicts(past.where(F.col("total_trades") > 0), ["login", "business_day"], rules)
    return judged.where("is_scalping").select("login", "business_day").distinct()


def scalping_flag_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a scalping flag foretells later profit: each day's client profit, split between accounts flagged by earlier trades and all others."""
    rows = market_holds(spark, data_dir).withColumn("business_day", business_day(F.col("close_time")))
    stats = stage(scalping.symbol_stats(rows, ["login", "business_day"]))
    days = stats.groupBy("login", "business_day").agg(F.sum("total_trades").alias("trades"), F.sum("total_profit").alias("profit"))
    marked = days.join(flagged_before(stats).withColumn("flagged", F.lit(True)), ["login", "business_day"], "left")
    flagged = F.coalesce(F.col("flagged"), F.lit(False))

    def totals(name: str, chosen: F.Column) -> list[F.Column]:
        return [F.count_if(chosen).alias(f"{name}_logins"), F.coalesce(F.sum(F.when(chosen, F.col("trades"))), F.lit(0)).alias(f"{name}_trades"),
                F.coalesce(F.sum(F.when(chosen, F.col("profit"))), F.lit(0)).cast("decimal(28,2)").alias(f"{name}_profit")]

    return marked.groupBy("business_day").agg(*totals("flagged", flagged), *totals("other", ~flagged))


STYLE_CHANGES_SQL = """
WITH d AS (SELECT login, CAST(close_time - INTERVAL 9 HOUR AS DATE) AS day,
                  AVG(CASE WHEN open_time IS NULL OR (epoch_us(close_time) - epoch_us(open_time)) // 1000000 < 120 THEN 1.0 ELSE 0.0 END) AS x
           FROM (SELECT DISTINCT ticket, login, open_time, close_time FROM trade_ledger WHERE cmd IN (0, 1)) GROUP BY ALL),
p AS (SELECT a.login, a.day, COUNT(*) FILTER (b.day < a.day) AS n1, COUNT(*) FILTER (b.day >= a.day) AS n2,
             AVG(b.x) FILTER (b.day < a.day) AS m1, AVG(b.x) FILTER (b.day >= a.day) AS m2,
             COALESCE(VAR_POP(b.x) FILTER (b.day < a.day), 0) * COUNT(*) FILTER (b.day < a.day) + VAR_POP(b.x) FILTER (b.day >= a.day) * COUNT(*) FILTER (b.day >= a.day) AS cost
      FROM d a JOIN d b ON a.login = b.login GROUP BY a.login, a.day HAVING MIN(b.x) < MAX(b.x)),
q AS (SELECT *, MIN(cost) OVER (PARTITION BY login) AS least FROM p WHERE n1 >= 5 AND n2 >= 5)
SELECT login, MIN(day) AS change_day, ARG_MIN(m1, day) AS share_before, ARG_MIN(m2, day) AS share_after, ARG_MIN(n1, day) AS days_before, ARG_MIN(n2, day) AS days_after
FROM q WHERE cost <= least + 1e-9 GROUP BY login"""
