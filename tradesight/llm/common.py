"""Small helpers shared by the text operators."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradesight.session import stage

CHUNK_ROWS = 1 << 16


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def whole_text(column: str | Column = "text") -> Column:
    """The text with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def quoted(df: DataFrame, name: str) -> Column:
    """Column of ``df`` by its exact name, dots and all."""
    return df["`" + name.replace("`", "``") + "`"]


def join_same(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on equal ``keys``, null matching null; each key comes back once."""
    renamed = right.withColumnsRenamed({k: f"{k}_right" for k in keys})
    return left.join(renamed, reduce(and_, (F.col(k).eqNullSafe(F.col(f"{k}_right")) for k in keys))).drop(*[f"{k}_right" for k in keys])


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """A stored copy of ``rows`` with ``position`` (from 0, within its group, nulls first) and ``members`` (rows of the group).

    Rows are sorted over all tasks by range; a row's position is its place in its
    own task plus the group's rows in the tasks before. So a group of any size is
    spread over many tasks. Rows equal in all of ``order`` may change places.
    """
    row = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn(
        "row", F.monotonically_increasing_id())
    row = stage(row).withColumn("task", F.shiftright("row", 33))
    tasks = row.groupBy(group, "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    of_group = Window.partitionBy(group)
    earlier = of_group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select(group, "task", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                         F.sum("n").over(of_group).alias("members"))
    return join_same(row, tasks, [group, "task"]).select(
        *rows.columns, (F.col("before") + F.col("row") - F.col("first")).alias("position"), "members")


def sum_before(rows: DataFrame, group: str, position: str, value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the smaller positions of the group, as column ``name``.

    Sums run over chunks of positions first and then over the chunks' totals, so
    no task sorts a whole group. ``rows`` is read twice and should be stored.
    """
    chunked = rows.withColumn("chunk", F.floor(F.col(position) / CHUNK_ROWS))
    totals = chunked.groupBy(group, "chunk").agg(F.sum(value).alias("total"))

    def earlier(*keys: str, by: str) -> Window:
        return Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)

    totals = totals.select(group, "chunk", F.coalesce(F.sum("total").over(earlier(group, by="chunk")), F.lit(0)).alias("chunks_before"))
    inside = chunked.withColumn("inside", F.coalesce(F.sum(value).over(earlier(group, "chunk", by=position)), F.lit(0)))
    return join_same(inside, totals, [group, "chunk"]).select(
        *rows.columns, (F.col("inside") + F.col("chunks_before")).alias(name))
