"""Names that differ by a few typing errors.

Two names are linked when their edit distance is at most a fifth of the longer one's
length. That many edits cannot touch every piece when the shorter name is cut into
pieces of three letters (two for short names): at least one piece occurs unchanged in
the longer name. Names therefore meet through the pieces of one and all equally long
stretches of the other, and only those that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesight.operators.linking import connected_components
from tradesight.operators.pairing import join_in_blocks
from tradesight.session import stage

SHORT_NAME = 8


def _stretches(name: Column, letters: int, step: int) -> Column:
    """Stretches of ``letters`` letters that begin every ``step`` letters."""
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.length(name) - letters + 1, F.lit(1)), F.lit(step)), lambda i: i + letters - 1 <= F.length(name))
    return F.array_distinct(F.transform(starts, lambda i: F.substr(name, i, F.lit(letters))))


def spelling_links(names: DataFrame) -> DataFrame:
    """``(src, dst)`` ids of linked names. ``names``: id, name, without repeats, stored."""
    size = F.length("name")
    pieces = names.select(F.col("id").alias("src"), F.col("name").alias("shorter"), F.explode(
        F.when(size <= SHORT_NAME, _stretches(F.col("name"), 2, 2)).otherwise(_stretches(F.col("name"), 3, 3))).alias("piece"))
    whole = names.select(F.col("id").alias("dst"), F.col("name").alias("longer"), F.explode(
        F.array_union(_stretches(F.col("name"), 2, 1), _stretches(F.col("name"), 3, 1))).alias("piece"))
    most = F.floor(F.length("longer") / 5).cast("int")
    apart = F.length("longer") - F.length("shorter")
    # Of equally long names each pair meets once.
    met = join_in_blocks(stage(pieces), stage(whole), ["piece"]).where(
        (apart <= most) & ((apart > 0) | ((apart == 0) & (F.col("src") < F.col("dst"))))).drop("piece").distinct()
    return met.where(F.levenshtein("shorter", "longer") <= most).select("src", "dst")


def spelling_families(names: DataFrame) -> DataFrame:
    """``names`` (name, trade_count and any other columns) with ``family``: the most traded name reachable over links.

    Among equally traded names the first in code point order names the family. A
    name without links is its own family.
    """
    listed = stage(names.withColumn("id", F.monotonically_increasing_id()))
    groups = connected_components(stage(spelling_links(listed.select("id", "name")))).withColumnRenamed("login", "id")
    grouped = listed.join(groups, "id", "left").withColumn("group_id", F.coalesce("group_id", "id"))
    families = grouped.groupBy("group_id").agg(F.min_by("name", F.struct(-F.col("trade_count"), F.col("name"))).alias("family"))
    return grouped.join(families, "group_id").select("family", *names.columns)
