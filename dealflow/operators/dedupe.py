"""Keep one landed copy per key.

Landed pages can carry the same record twice. Which copy wins is decided by
the landing position captured at the scan (page, then position in the page),
never by ``dropDuplicates``, which promises no particular survivor.
A ``row_number() = 1`` filter is planned as a group limit, so Spark keeps only
the best row per key inside each task before and after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first by ``order``; rows with a null key are dropped."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return (
        df.filter(cond)
        .withColumn("_landing_rank", F.row_number().over(w))
        .filter(F.col("_landing_rank") == 1)
        .drop("_landing_rank")
    )


def first_landed(df: DataFrame, key: str) -> DataFrame:
    return keep_first(df, key, [F.col("page_id").asc(), F.col("page_pos").asc()])
