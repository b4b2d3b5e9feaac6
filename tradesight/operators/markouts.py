"""Price moves shortly after trades were opened, from one-minute bars.

Bars are gathered per symbol and quarter of an hour, each quarter together with
what follows it up to the longest horizon. A trade then finds all the bars it
needs in the one row of its own quarter, so the join adds no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTER = 15


def _quarter(ts: Column) -> Column:
    minutes = F.minute(ts)
    return ts.cast("date").cast("timestamp_ntz") + F.make_interval(hours=F.hour(ts), mins=minutes - minutes % QUARTER)


def bars_by_quarter(bars: DataFrame, longest: int) -> DataFrame:
    """``(bar_symbol, quarter, bars)``: the bars from a quarter's start to ``longest`` minutes after its end.

    There is one bar a minute, so a list has at most ``longest`` + 15 entries.
    """
    back = [_quarter(F.col("bar_time")) - F.make_interval(mins=F.lit(QUARTER * k)) for k in range(-(-longest // QUARTER) + 1)]
    return bars.select(F.col("symbol").alias("bar_symbol"), F.explode(F.array(*back)).alias("quarter"), F.struct("bar_time", "open").alias("bar")).groupBy(
        "bar_symbol", "quarter").agg(F.collect_set("bar").alias("bars"))


def entry_markouts(trades: DataFrame, bars: DataFrame, specs: DataFrame, horizons: Sequence[int] = (1, 5, 15), buy_cmd: int = 0) -> DataFrame:
    """``(login, horizon_minutes, trades, avg_move_bp, favourable_share)``.

    The later price is the open of the latest bar after the trade's opening and
    within the horizon; trades without one are left out there. The move is in
    hundredths of a percent of the open price, its sign reversed for a sell.
    """
    priced = trades.join(specs, "symbol").withColumn("quarter", _quarter(F.col("open_time"))).join(
        bars_by_quarter(bars, max(horizons)), ["bar_symbol", "quarter"])
    opened = F.col("open_time")

    def later(minutes: int) -> Column:
        end = opened + F.make_interval(mins=F.lit(minutes))
        return F.array_max(F.filter("bars", lambda b: (b["bar_time"] > opened) & (b["bar_time"] <= end)))["open"]

    steps = F.array(*[F.struct(F.lit(h).alias("horizon_minutes"), later(h).alias("later")) for h in horizons])
    moves = priced.select("login", "cmd", "open_price", F.inline(steps)).where(F.col("later").isNotNull())
    gain = F.when(F.col("cmd") == buy_cmd, F.col("later") - F.col("open_price")).otherwise(F.col("open_price") - F.col("later"))
    return moves.withColumn("gain", gain).groupBy("login", "horizon_minutes").agg(
        F.count(F.lit(1)).alias("trades"), F.avg(F.col("gain").cast("double") / F.col("open_price").cast("double") * 10000).alias("avg_move_bp"),
        (F.count_if(F.col("gain") > 0) / F.count(F.lit(1))).alias("favourable_share"))
