"""Table scans: Parquet folders, JDBC tables and month-partitioned trade storage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesight import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table of ``data_dir`` with its fixed schema, keeping only ``columns``.

    Selecting early lets the Parquet scan read just those columns.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def scan_table(
    spark: SparkSession,
    source: dict,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read chosen columns of a database table through Spark's JDBC source.

    ``source`` holds the caller's JDBC options (``url``, ``dbtable``, ``user``,
    ``password`` ...). With ``partitionColumn``, ``lowerBound``, ``upperBound``
    and ``numPartitions`` the read is split over that many parallel queries.
    Column choice and filters applied afterwards are pushed into the query.
    """
    df = spark.read.format("jdbc").options(**{k: str(v) for k, v in source.items()}).load()
    return df.select(*columns) if columns else df


def month_key(col: Column) -> Column:
    """The ``yyyy-MM`` text of a timestamp: the partition key of stored trades."""
    return F.date_format(col, "yyyy-MM")


def months_between_inclusive(start: datetime, end: datetime) -> list[str]:
    """Every ``yyyy-MM`` that a window from ``start`` to ``end`` touches."""
    months = []
    year, month = start.year, start.month
    while (year, month) <= (end.year, end.month):
        months.append(f"{year:04d}-{month:02d}")
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return months


def scan_monthly_trades(
    spark: SparkSession,
    stored_path: str,
    start: datetime,
    end: datetime | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Trades of a window from storage partitioned by ``close_month``.

    The month predicate lists every month the window touches, so partition
    pruning skips the other months without losing trades at month boundaries;
    the exact time predicate then keeps the window itself (both ends included).
    """
    df = spark.read.parquet(stored_path)
    cond = F.col("close_time") >= F.lit(start)
    if end is not None:
        cond = cond & (F.col("close_time") <= F.lit(end))
        cond = F.col("close_month").isin(months_between_inclusive(start, end)) & cond
    else:
        cond = (F.col("close_month") >= F.lit(f"{start.year:04d}-{start.month:02d}")) & cond
    df = df.where(cond)
    return df.select(*columns) if columns else df
