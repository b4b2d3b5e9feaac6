"""Leaderboards: ordered top-n with a rank column and explicit tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int, per: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` (per group of ``per`` columns when given), ranked from 1.

    ``order`` must end in a unique key so ranks are deterministic. Without
    ``per`` the plan is a single TakeOrderedAndProject (each task keeps its own
    top n); with ``per`` the row_number filter becomes a per-partition
    WindowGroupLimit, so only n rows per group reach the window.
    """
    if per:
        w = Window.partitionBy(*per).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
    top = df.orderBy(*order).limit(n)
    # At most n rows remain, so one ordered window over them is cheap.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
