"""When an account changed its trading style."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIE = 1e-9


def change_points(days: DataFrame, min_days: int = 5) -> DataFrame:
    """The day that best splits each login's daily figures into an earlier and a later level.

    ``days``: login, business_day, share, one row a day. Both parts hold at least
    ``min_days`` days; the split leaves the least squared distance to the means of
    its parts, and the earliest of equally good ones is taken. Logins with fewer
    days, or the same figure on all of them, have no change.

    Squared distances follow from running sums, so one pass over an account's days
    judges every split.
    """
    whole = Window.partitionBy("login")
    before = whole.orderBy("business_day").rowsBetween(Window.unboundedPreceding, -1)
    # Figures are taken from the account's mean, which keeps the sums small and exact.
    centred = days.withColumn("mean", F.avg("share").over(whole)).withColumn("x", F.col("share") - F.col("mean"))
    sums = centred.withColumns({
        "n": F.count(F.lit(1)).over(whole), "spread": F.max("share").over(whole) - F.min("share").over(whole), "sum": F.sum("x").over(whole),
        "n_before": F.count(F.lit(1)).over(before), "sum_before": F.coalesce(F.sum("x").over(before), F.lit(0.0))})
    sums = sums.where((F.col("n_before") >= min_days) & (F.col("n") - F.col("n_before") >= min_days) & (F.col("spread") > 0)).withColumns({
        "n_after": F.col("n") - F.col("n_before"), "sum_after": F.col("sum") - F.col("sum_before")})
    # The squares' total is the same for all splits: the more the means explain, the less is left.
    explained = F.col("sum_before") ** 2 / F.col("n_before") + F.col("sum_after") ** 2 / F.col("n_after")
    best = sums.withColumn("explained", explained).withColumn("most", F.max("explained").over(whole)).where(F.col("explained") >= F.col("most") - TIE)
    return best.groupBy("login").agg(F.min_by(F.struct(
        F.col("business_day").alias("change_day"), (F.col("mean") + F.col("sum_before") / F.col("n_before")).alias("share_before"),
        (F.col("mean") + F.col("sum_after") / F.col("n_after")).alias("share_after"), F.col("n_before").alias("days_before"),
        F.col("n_after").alias("days_after")), "business_day").alias("c")).select("login", "c.*")
