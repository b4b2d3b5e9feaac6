"""Running profit and loss of each account's open trades, minute by minute.

Valuing every trade at every minute would multiply trades by minutes. Instead,
an account's open trades in one instrument are held as a position: how much a
price move of 1 gains or costs, and what was paid. A trade changes its position
twice, when its first bar arrives and after it closes, and changes are added up
by minute first, so the work depends on accounts and minutes, not on trades.

Positions are carried from one business day into the next as a change at its
start. Each account and business day can then be valued on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesight.functions.columns import BUSINESS_DAY_START_HOURS, business_day, hour_start

# What a price move of 1 brings for buys and costs for sells, what was paid or received, and the number of trades.
POSITION = {"bought": "decimal(19,4)", "sold": "decimal(19,4)", "paid": "decimal(30,9)", "trades": "bigint"}


def latest_prices(bars: DataFrame, specs: DataFrame) -> DataFrame:
    """``(bar_symbol, business_day, t, low, high)``: each instrument's latest bar at every minute for which any has one."""
    minutes = bars.select(F.col("bar_time").alias("t")).distinct()
    named = minutes.select("t", business_day(F.col("t")).alias("business_day"), specs.agg(F.collect_set("bar_symbol")).scalar().alias("names"))
    known = bars.select(F.col("symbol").alias("bar_symbol"), F.col("bar_time").alias("t"), F.struct("low", "high").alias("bar")).distinct()
    grid = named.select("t", "business_day", F.explode("names").alias("bar_symbol")).join(known, ["bar_symbol", "t"], "left")
    day = ["bar_symbol", "business_day"]
    last_of_day = grid.groupBy(*day).agg(F.max_by("bar", F.when(F.col("bar").isNotNull(), F.col("t"))).alias("bar"))
    earlier = Window.partitionBy("bar_symbol").orderBy("business_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of_day.select(*day, F.last("bar", ignorenulls=True).over(earlier).alias("carried"))
    so_far = F.last("bar", ignorenulls=True).over(Window.partitionBy(*day).orderBy("t"))
    filled = grid.withColumn("bar", so_far).join(carried, day).withColumn("bar", F.coalesce("bar", "carried"))
    return filled.where(F.col("bar").isNotNull()).select(*day, "t", "bar.low", "bar.high")


def next_bars(bars: DataFrame) -> DataFrame:
    """``(bar_symbol, hour, times, later)``: where a trade opened in ``hour`` finds its first bar.

    ``times`` are the hour's bars and ``later`` is the first one after them. An
    hour without bars is answered by the next one that has some.
    """
    hours = bars.groupBy(F.col("symbol").alias("bar_symbol"), hour_start(F.col("bar_time")).alias("hour")).agg(F.collect_set("bar_time").alias("times"))
    in_order, step = Window.partitionBy("bar_symbol").orderBy("hour"), F.make_interval(hours=F.lit(1))
    since = F.coalesce(F.lag("hour").over(in_order) + step, F.col("hour"))
    hours = hours.select("bar_symbol", "hour", "times", F.lead(F.array_min("times")).over(in_order).alias("later"), since.alias("since"))
    return hours.withColumn("hour", F.explode(F.sequence("since", "hour", step))).drop("since")


def position_changes(trades: DataFrame, bars: DataFrame, specs: DataFrame, buy_cmd: int = 0) -> DataFrame:
    """What each account's trades add to and take from its positions: (login, bar_symbol, business_day, t, position columns)."""
    coming = next_bars(bars)
    first = coming.groupBy("bar_symbol").agg(F.min("hour").alias("first_hour"))
    opened = trades.join(specs.join(first, "bar_symbol"), "symbol").withColumn("hour", F.greatest(hour_start(F.col("open_time")), "first_hour"))
    start = F.coalesce(F.array_min(F.filter("times", lambda t: t >= F.col("open_time"))), F.col("later"))
    valued = opened.join(coming, ["bar_symbol", "hour"]).withColumn("start", start).where(F.col("start") <= F.col("close_time"))
    size = (F.col("lots") * F.col("lot_value")).cast("decimal(18,4)")
    is_buy, none = F.col("cmd") == buy_cmd, F.lit(0).cast("decimal(18,4)")
    cost = size * F.col("open_price")
    values = {"bought": F.when(is_buy, size).otherwise(none), "sold": F.when(is_buy, none).otherwise(size),
              "paid": F.when(is_buy, -cost).otherwise(cost), "trades": F.lit(1)}
    after_close = hour_start(F.col("close_time")) + F.make_interval(mins=F.minute("close_time") + 1)
    comes = F.struct(F.col("start").alias("t"), *[v.alias(n) for n, v in values.items()])
    goes = F.struct(after_close.alias("t"), *[(-v).alias(n) for n, v in values.items()])
    changes = valued.select("login", "bar_symbol", F.explode(F.array(comes, goes)).alias("change")).select("login", "bar_symbol", "change.*")
    return changes.groupBy("login", "bar_symbol", business_day(F.col("t")).alias("business_day"), "t").agg(*_summed())


def _summed(over=None) -> list[Column]:
    return [(F.sum(n) if over is None else F.coalesce(F.sum(n).over(over), F.lit(0))).cast(kind).alias(n) for n, kind in POSITION.items()]


def open_days(changes: DataFrame) -> DataFrame:
    """Each business day on which an account holds a position: the position it starts with, and the times between which one is open."""
    day = ["login", "bar_symbol", "business_day"]
    daily = changes.groupBy(*day).agg(*_summed(), F.min("t").alias("first"), F.max("t").alias("last"))
    in_order = Window.partitionBy("login", "bar_symbol").orderBy("business_day")
    before = daily.select(*day, "first", "last", F.struct(*_summed(in_order.rowsBetween(Window.unboundedPreceding, -1))).alias("before"),
                          F.struct(*_summed(in_order)).alias("after"), F.lead("business_day").over(in_order).alias("next_day"))
    # Positions that stay open are there on all days up to the next change.
    until = F.when(F.col("after.trades") > 0, F.date_sub("next_day", 1)).otherwise(F.col("business_day"))
    days = before.withColumn("changed", F.col("business_day")).withColumn("business_day", F.explode(F.sequence("business_day", until)))
    same_day = F.col("business_day") == F.col("changed")
    held = F.when(same_day, F.col("before")).otherwise(F.col("after"))
    opening = F.col("business_day").cast("timestamp_ntz") + F.make_interval(hours=F.lit(BUSINESS_DAY_START_HOURS))
    return days.select(*day, opening.alias("t"), held.alias("held"),
                       F.when(same_day & (F.col("before.trades") == 0), F.col("first")).otherwise(opening).alias("first"),
                       F.when(same_day & (F.col("after.trades") == 0), F.col("last")).alias("last"))


def worst_running_loss(trades: DataFrame, bars: DataFrame, specs: DataFrame, buy_cmd: int = 0) -> DataFrame:
    """Per business day and login: the greatest loss that its open trades showed together at any minute, and the most trades open at once.

    ``trades`` has one row per ticket. Buys are valued at a bar's low, sells at its
    high; a trade counts from its instrument's first bar after it opened until it
    closes. A day that never showed a loss has 0.
    """
    changes = position_changes(trades, bars, specs, buy_cmd)
    days = open_days(changes)
    key = ["login", "bar_symbol", "business_day"]
    minutes = days.select(*key, "first", "last").join(latest_prices(bars, specs), ["bar_symbol", "business_day"]).where(
        (F.col("t") >= F.col("first")) & (F.col("last").isNull() | (F.col("t") <= F.col("last")))).select(*key, "t", "low", "high")
    rows = changes.unionByName(days.select(*key, "t", "held.*")).unionByName(minutes, allowMissingColumns=True)
    # One exchange serves the running positions, the sum over instruments and the day's extremes.
    dealt = rows.repartition("login", "business_day")
    running = dealt.select(*key, "t", "low", "high", *_summed(Window.partitionBy(*key).orderBy("t"))).where(F.col("low").isNotNull() & (F.col("trades") > 0))
    result = (F.col("bought") * F.col("low")).cast("decimal(30,9)") - (F.col("sold") * F.col("high")).cast("decimal(30,9)") + F.col("paid")
    at_once = running.groupBy("login", "business_day", "t").agg(F.sum(result).alias("result"), F.sum("trades").alias("trades"))
    return at_once.groupBy("business_day", "login").agg(
        F.greatest(-F.min("result"), F.lit(0)).cast("decimal(28,2)").alias("worst_loss"), F.max("trades").alias("max_open_trades"))
