"""Ranking and numbering that stay distributed.

``top_k`` keeps the first k rows (of each group) with a ``row_number`` filter,
which Spark plans as a group limit: every task keeps at most k rows per group
before the shuffle, so even a group holding a third of all rows costs k rows
of shuffle. ``number_within`` numbers *all* rows of each group in order without
sending a whole group to one task: rows are range-partitioned on the sort key
(a hot group spans many partitions), numbered inside each partition, stored with
their partition's number, and shifted by the row counts of the earlier partitions of
the same group. The counts are taken from the stored rows: partitioning anew would
sample other range bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.session import broadcast_if_small, materialize


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank",
          group: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows by ``order`` (per ``group``), numbered from 1 as int."""
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    if not group:
        # The global top k is at most k rows: limit first, then number them.
        df = df.orderBy(*order).limit(k)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                  name: str = "position", max_partition_stats_rows: int = 1_000_000) -> DataFrame:
    """Number every row 1..n within its group in ``order``, exactly and at scale."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    g = [F.col(c) for c in group]
    ranged = (df.repartitionByRange(parts, *g, *order)
              .withColumn("_part", F.spark_partition_id()))
    local_w = Window.partitionBy("_part", *group).orderBy(*order)
    local = materialize(ranged.withColumn("_local", F.row_number().over(local_w)))
    counts = local.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    offsets = broadcast_if_small(offsets, max_partition_stats_rows)
    keys = ["_part", *group]
    cond = None
    for k in keys:
        c = F.col(f"l.{k}").eqNullSafe(F.col(f"o.{k}"))
        cond = c if cond is None else cond & c
    joined = local.alias("l").join(offsets.alias("o"), cond, "inner")
    out_cols = [F.col(f"l.{c}") for c in df.columns]
    return joined.select(*out_cols, (F.col("o._offset") + F.col("l._local")).cast("bigint").alias(name))
