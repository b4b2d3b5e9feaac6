"""Accounts linked by opening the same trade at the same moment (copy or multi-account trading).

Trades are first collapsed to one row per (login, symbol, cmd, open_time) with
a count, so an account firing many orders at one instant costs one row. Pairs
are then found by an equi-join on (symbol, cmd, time bucket), in blocks where a
bucket is crowded; the exact gap is checked after the join. Linked logins are grouped
into connected components by iterated minimum-label propagation with pointer
jumping, staging each round as a table to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradesight.operators.pairing import epoch_micros, join_in_blocks, own_bucket, reached_buckets
from tradesight.session import stage

def _opened_together(rows: DataFrame, value: str, gap: int) -> DataFrame:
    """Pairs (src < dst, us_a, us_b, and ``value`` of both) of stored rows opened at most ``gap`` microseconds apart."""
    a = rows.select(F.col("login").alias("src"), "symbol", "cmd", own_bucket(F.col("us"), gap).alias("bucket"),
                    F.col("us").alias("us_a"), F.col(value).alias(f"{value}_a"))
    b = rows.select(F.col("login").alias("dst"), "symbol", "cmd", F.explode(reached_buckets(F.col("us"), gap)).alias("bucket"),
                    F.col("us").alias("us_b"), F.col(value).alias(f"{value}_b"))
    return join_in_blocks(a, b, ["symbol", "cmd", "bucket"]).where(
        (F.col("src") < F.col("dst")) & (F.abs(F.col("us_a") - F.col("us_b")) <= gap))


def link_edges(trades: DataFrame, min_pairs: int = 5, max_gap_seconds: int = 2) -> DataFrame:
    """Login pairs ``(src < dst)`` with at least ``min_pairs`` trade pairs opened within the gap."""
    per = trades.groupBy("login", "symbol", "cmd", "open_time").agg(F.count(F.lit(1)).alias("n"))
    per = stage(per.withColumn("us", epoch_micros(F.col("open_time"))).drop("open_time"))
    pairs = _opened_together(per, "n", max_gap_seconds * 1_000_000)
    return (pairs.groupBy("src", "dst").agg(F.sum(F.col("n_a") * F.col("n_b")).alias("pairs"))
            .where(F.col("pairs") >= min_pairs).select("src", "dst"))


def links_reached(trades: DataFrame, min_pairs: int = 5, max_gap_seconds: int = 2) -> DataFrame:
    """``(login_a, login_b, reached_at)``: linked logins, and when the last trade pair needed had reached the ledger.

    A trade pair is known at the later ``synced_at`` of its trades.
    """
    rows = stage(trades.select("login", "symbol", "cmd", epoch_micros(F.col("open_time")).alias("us"), "synced_at"))
    known = _opened_together(rows, "synced_at", max_gap_seconds * 1_000_000).select(
        "src", "dst", F.greatest("synced_at_a", "synced_at_b").alias("known"))
    turn = F.row_number().over(Window.partitionBy("src", "dst").orderBy("known"))
    return known.withColumn("turn", turn).where(F.col("turn") <= min_pairs).where(F.col("turn") == min_pairs).select(
        F.col("src").alias("login_a"), F.col("dst").alias("login_b"), F.col("known").alias("reached_at"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(login, group_id)`` where group_id is the least login of the component.

    Each round lowers every label to the least label among its neighbours and
    then jumps to the label's own label. Labels never rise, so a round that
    leaves the sum of all labels unchanged has changed no label: the loop then
    stops (one small aggregate per round, no comparison join).
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = stage(both)
    labels = stage(both.select(F.col("src").alias("login")).distinct().withColumn("label", F.col("login")))
    total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
    while True:
        nbr = both.join(labels.withColumnRenamed("login", "src"), "src").groupBy("dst").agg(
            F.min("label").alias("nbr_label")).withColumnRenamed("dst", "login")
        hooked = labels.join(nbr, "login", "left").select(
            "login", F.least(F.col("label"), F.coalesce(F.col("nbr_label"), F.col("label"))).alias("label"))
        parent = hooked.select(F.col("login").alias("label"), F.col("label").alias("grand"))
        jumped = hooked.join(parent, "label", "left").select(
            "login", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label"))
        labels = stage(jumped)
        new_total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if new_total == total:
            return labels.withColumnRenamed("label", "group_id")
        total = new_total


def copy_trading_groups(trades: DataFrame, min_pairs: int = 5, max_gap_seconds: int = 2) -> DataFrame:
    comps = connected_components(link_edges(trades, min_pairs, max_gap_seconds))
    sizes = comps.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "group_id").select("login", "group_id", "group_size")
