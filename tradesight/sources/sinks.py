"""Writers for leaderboards and stored report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


def sink_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a leaderboard as CSV with a header row.

    Leaderboards are bounded (top n rows), so one output file is safe; pass
    ``single_file=False`` for unbounded tables.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def sink_report(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Store a report table as Parquet, replacing only the partitions present in ``df``.

    Dynamic partition overwrite means a rerun for one day (or statement)
    replaces that day's earlier output and leaves every other day untouched.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_report(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def nothing_stored(error: AnalysisException) -> bool:
    """True when a read failed because nothing was ever written there."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def sink_partition(df: DataFrame, path: str, column: str, value: object) -> None:
    """Store ``df`` as the whole of one partition, replacing what it held, also when ``df`` is empty."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def read_stored(spark, path: str, schema) -> DataFrame:
    """Read back a stored table with the schema it was written with.

    An empty result leaves no data files, so the schema cannot be inferred;
    giving it keeps an empty table an empty table.
    """
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if nothing_stored(error):
            return spark.createDataFrame([], schema)
        raise
