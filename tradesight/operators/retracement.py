"""Worst adverse price move of each trade while it was open, from one-minute bars.

A trade open for weeks spans tens of thousands of minute bars, so a plain
range join (bars of the symbol between open and close) grows with the hold.
Instead each trade's interval is cut into at most a few pieces at three
levels: partial hours at minute level, partial days at hour level, and whole
days at day level. Bars are pre-aggregated per hour and per day (min low,
max high, bar count). Each piece is then an equi-join on
``(level, symbol, bucket)`` plus a range filter inside the bucket, so a trade
meets at most 60 rows per minute piece, 24 per hour piece and one per day.
Trades without bars are kept by a final left join and get 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 0, 1, 2


def minute_number(ts: Column) -> Column:
    """Full minutes since 1970 of a zone-free time: plain numbers are far cheaper to cut up than times."""
    return F.unix_date(ts.cast("date")).cast("bigint") * 1440 + F.hour(ts) * 60 + F.minute(ts)


def _units(number: Column, size: int) -> Column:
    return F.floor(number / size)


def bar_levels(bars: DataFrame) -> DataFrame:
    """Minute bars plus hourly and daily rollups: ``(level, symbol, bucket, t, low, high, n)``.

    ``t`` numbers the minutes, hours or days; the bucket is the hour of a minute,
    the day of an hour, and the day itself.
    """
    def rolled(rows: DataFrame) -> DataFrame:
        return rows.groupBy("symbol", F.col("bucket").alias("t")).agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"))

    t = F.col("t")
    minutes = bars.select("symbol", minute_number(F.col("bar_time")).alias("t"), "low", "high", F.lit(1).cast("bigint").alias("n")).withColumn("bucket", _units(t, 60))
    hours = rolled(minutes).withColumn("bucket", _units(t, 24))
    # Days roll up from hours, so the minute bars are aggregated only once.
    days = rolled(hours).withColumn("bucket", t)
    levels = [rows.withColumn("level", F.lit(level)) for level, rows in ((MINUTE, minutes), (HOUR, hours), (DAY, days))]
    return levels[0].unionByName(levels[1]).unionByName(levels[2])


def _piece(level: int, bucket: Column, lo: Column, hi: Column, when: Column) -> Column:
    return F.when(when, F.struct(F.lit(level).alias("level"), bucket.alias("bucket"), lo.alias("lo"), hi.alias("hi")))


def _edges(level: int, size: int, lo: Column, hi: Column, first: Column, last: Column) -> list[Column]:
    """What ``lo`` to ``hi`` leaves over around the whole buckets ``first`` to ``last``; all of it if there are none."""
    whole = first <= last
    return [
        _piece(level, _units(lo, size), lo, hi, ~whole & (lo <= hi)),
        _piece(level, _units(hi, size), lo, hi, ~whole & (lo <= hi) & (_units(lo, size) != _units(hi, size))),
        _piece(level, first - 1, lo, first * size - 1, whole & (lo < first * size)),
        _piece(level, last + 1, (last + 1) * size, hi, whole & ((last + 1) * size <= hi)),
    ]


def interval_pieces(trades: DataFrame) -> DataFrame:
    """Cut each ``[open_time, close_time]`` into level pieces: ``(ticket, symbol, level, bucket, lo, hi)``.

    Bars count when ``open_time <= bar_time <= close_time``; a bar's time is the start of its minute.
    """
    o, c = F.col("open_time"), F.col("close_time")
    started = F.when(F.extract(F.lit("SECOND"), o) > 0, 1).otherwise(0)  # the minute in which it opened began earlier
    cut = trades.where(o.isNotNull() & (o <= c)).select("ticket", "symbol", (minute_number(o) + started).alias("m1"), minute_number(c).alias("m2"))
    m1, m2, h1, h2, d1, d2 = map(F.col, ("m1", "m2", "h1", "h2", "d1", "d2"))
    cut = cut.select("*", _units(m1 + 59, 60).alias("h1"), (_units(m2 + 1, 60) - 1).alias("h2"))
    cut = cut.select("*", _units(h1 + 23, 24).alias("d1"), (_units(h2 + 1, 24) - 1).alias("d2"))
    days = F.when(d1 <= d2, F.transform(F.sequence(d1, d2), lambda d: F.struct(F.lit(DAY).alias("level"), d.alias("bucket"), d.alias("lo"), d.alias("hi"))))
    edges = F.array(*_edges(MINUTE, 60, m1, m2, h1, h2), *_edges(HOUR, 24, h1, h2, d1, d2))
    pieces = F.concat(F.filter(edges, lambda p: p.isNotNull()), F.coalesce(days, F.array()))
    return cut.select("ticket", "symbol", F.explode(pieces).alias("p")).select("ticket", "symbol", "p.*")


def bar_extremes(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Per ticket: least low, greatest high and number of minute bars while open."""
    pieces = interval_pieces(trades)
    levels = bar_levels(bars)
    joined = pieces.join(levels, ["level", "symbol", "bucket"]).where(F.col("t").between(F.col("lo"), F.col("hi")))
    return joined.groupBy("ticket").agg(F.min("low").alias("min_low"), F.max("high").alias("max_high"),
                                        F.sum("n").alias("n_bars"))


def retracement(trades: DataFrame, bars: DataFrame, buy_cmd: int = 0) -> DataFrame:
    """Each trade with ``retracement`` and ``n_bars``.

    A buy (``cmd == buy_cmd``) retraces by open price minus the least low, any
    other trade by the greatest high minus open price. No bars gives 0; the
    value is not clamped.
    """
    ext = bar_extremes(trades.select("ticket", "symbol", "open_time", "close_time"), bars)
    out = trades.join(ext, "ticket", "left")
    move = F.when(F.col("cmd") == buy_cmd, F.col("open_price") - F.col("min_low")).otherwise(
        F.col("max_high") - F.col("open_price"))
    return out.withColumn("retracement", F.coalesce(move, F.lit(0)).cast("decimal(18,5)")).withColumn(
        "n_bars", F.coalesce(F.col("n_bars"), F.lit(0)).cast("bigint")).drop("min_low", "max_high")
