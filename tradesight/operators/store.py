"""Keyed writes into stored, partitioned tables: upserts that append new keys and
rewrite only the partitions where stored keys change, and idempotent appends of
rows whose key is new.

Both look up keys in the partitions that the incoming rows touch, and read no
other columns for that, so a batch writes in proportion to its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesight.session import stage
from tradesight.sources import sinks


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if sinks.nothing_stored(error):
            return None
        raise


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct partition values of a batch (a handful of months or days)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def _among(column: str, values: list) -> Column:
    """Whether ``column`` has one of ``values``, null among them."""
    found = F.coalesce(F.col(column).isin([v for v in values if v is not None]), F.lit(False))
    return found | F.col(column).isNull() if None in values else found


def _newest(rows: DataFrame, key: str, order_by: str) -> DataFrame:
    """One row per ``key``: that with the greatest ``order_by``, then with the greatest other values."""
    cols = [c for c in rows.columns if c != key]
    latest = rows.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct(F.col(order_by), *[F.col(c) for c in cols if c != order_by])).alias("r"))
    return latest.select(key, "r.*").select(*rows.columns)


def upsert_latest(spark: SparkSession, incoming: DataFrame, path: str, key: str, order_by: str,
                  partition_col: str) -> None:
    """Merge ``incoming`` into the table at ``path``: one row per ``key``, the greatest ``order_by`` wins.

    The keys stored in the partitions of ``incoming`` tell which rows are new.
    New rows are appended; only partitions where a stored key comes again are
    merged and rewritten (dynamic partition overwrite). A key keeps its partition
    across versions. The merged rows are staged as a table before the overwrite so
    the write never reads from the files it replaces.
    """
    fresh = stage(_newest(incoming, key, order_by))
    parts = touched_values(fresh, partition_col)
    if not parts:
        return
    existing = read_if_exists(spark, path)
    if existing is not None:
        stored = existing.where(_among(partition_col, parts))
        keys = stored.select(F.col(key).alias("stored_key"), F.col(partition_col).alias("stored_part"))
        met = fresh.join(keys, F.col(key).eqNullSafe(F.col("stored_key")))
        again = touched_values(met.select(F.explode(F.array(partition_col, "stored_part")).alias("part")), "part")
        if again:
            both = stored.where(_among(partition_col, again)).select(*fresh.columns).unionByName(fresh.where(_among(partition_col, again)))
            sinks.sink_report(stage(_newest(both, key, order_by)), path, partition_by=[partition_col])
            fresh = fresh.where(~_among(partition_col, again))
    sinks.append_report(fresh, path, [partition_col])


def append_new_keys(spark: SparkSession, incoming: DataFrame, path: str, keys: Sequence[str],
                    partition_by: Sequence[str] = ()) -> DataFrame:
    """Append the rows of ``incoming`` whose key is not stored yet; returns the rows appended.

    Replaying the same batch (after a restart) appends nothing, so the table
    never holds a key twice. Incoming rows are de-duplicated on the key first.
    """
    fresh = incoming.dropDuplicates(list(keys))
    existing = read_if_exists(spark, path)
    if existing is not None:
        stored = existing
        if partition_by:
            part = partition_by[0]
            stored = stored.where(F.col(part).isin(touched_values(fresh, part)))
        fresh = fresh.join(stored.select(*keys), list(keys), "left_anti")
    fresh = stage(fresh)
    sinks.append_report(fresh, path, partition_by)
    return fresh
