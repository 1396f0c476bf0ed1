"""Distribution statistics per group, derived from value counts.

``value_counts`` reduces rows to one per group and distinct value. The measures here are
whole days, so that table stays small at any row count; percentiles, boxes, histograms and
densities are all exact functions of it, and a report that shows several counts once and
passes the counts on. Per-group bounds are joined back to the counts with a size-checked
broadcast (one row per group).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.rounding import round_half_even
from dealflow.session import broadcast_if_small

_GROUP_STATS_MAX_ROWS = 1_000_000

#: Column of a counted table that says how many rows have the value.
ROWS = "value_rows"


def _exact(c: Column) -> Column:
    """Remove floating noise below 1e-6 before a value is rounded or compared."""
    return round_half_even(c, 6)


def value_counts(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """One row per group and distinct value that is not null, with its number of rows
    (``ROWS``). A table that is counted already is taken as it is."""
    if ROWS in df.columns:
        return df
    return df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias(ROWS))


def mean(value: str) -> Column:
    """The mean over the counted rows."""
    return F.sum(F.col(value).cast("double") * F.col(ROWS)) / F.sum(ROWS)


def ordered_sum(c: Column) -> Column:
    """The sum of a term for each distinct value, added in order of size, so that it is the
    same to the last digit however the rows are spread."""
    return F.aggregate(F.array_sort(F.collect_list(c)), F.lit(0.0), lambda total, x: total + x)


def quantiles(df: DataFrame, group: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact linearly interpolated percentiles per group, plus ``n`` and ``mean``."""
    counts = value_counts(df, group, value)
    arr = F.percentile(F.col(value).cast("double"), F.array(*[F.lit(p) for p in probs.values()]), F.col(ROWS))
    agg = counts.groupBy(*group).agg(F.sum(ROWS).alias("n"), mean(value).alias("mean"), arr.alias("_q"))
    return agg.select(*group, "n", "mean",
                      *[_exact(F.col("_q")[i]).alias(name) for i, name in enumerate(probs)])


def with_group_stats(df: DataFrame, stats: DataFrame, group: Sequence[str]) -> DataFrame:
    """Attach one-row-per-group statistics to every row of the group."""
    return df.join(broadcast_if_small(stats, _GROUP_STATS_MAX_ROWS), list(group), "inner")


def box_stats(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts."""
    df = value_counts(df, group, value)
    q = quantiles(df, group, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n", "mean")
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    v = F.col(value).cast("double")
    rows = with_group_stats(df, q, group)
    whiskers = rows.groupBy(*group).agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"))
    out = with_group_stats(rows, whiskers, group).groupBy(*group).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.first("lower_whisker").alias("lower_whisker"), F.first("upper_whisker").alias("upper_whisker"),
        F.sum(F.when((v < F.col("lower_whisker")) | (v > F.col("upper_whisker")), F.col(ROWS)).otherwise(0)).alias("outliers"))
    return out


def histogram(df: DataFrame, group: Sequence[str], value: str, bins: int = 30) -> DataFrame:
    """Density histogram in ``bins`` equal-width bins on [min, max] per group.

    Bin of an integer value is computed exactly in integers:
    ``(x - min) * bins div (max - min)``, the maximum going to the last bin.
    With min = max there is one bin of width 1. Only bins with rows appear.
    """
    df = value_counts(df, group, value)
    stats = df.groupBy(*group).agg(F.min(value).alias("_min"), F.max(value).alias("_max"), F.sum(ROWS).alias("_n"))
    rows = with_group_stats(df, stats, group)
    span = F.col("_max") - F.col("_min")
    b = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.expr(f"(`{value}` - _min) * {bins} div (_max - _min)"), F.lit(bins - 1)))
    counted = rows.withColumn("bin", b.cast("int")).groupBy(*group, "bin").agg(
        F.sum(ROWS).alias("count"), F.first("_min").alias("_min"), F.first("_max").alias("_max"),
        F.first("_n").alias("_n"))
    width = F.when(F.col("_max") == F.col("_min"), F.lit(1.0)).otherwise(
        (F.col("_max") - F.col("_min")).cast("double") / bins)
    return counted.select(
        *group, "bin",
        (F.col("_min") + F.col("bin") * width).alias("lower"),
        (F.col("_min") + (F.col("bin") + 1) * width).alias("upper"),
        "count",
        (F.col("count") / (F.col("_n") * width)).alias("density"))


def kernel_density(df: DataFrame, group: Sequence[str], value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max per group.

    Bandwidth is Scott's rule, sample standard deviation x n^(-1/5). Groups with
    one value or no spread give no rows.
    """
    df = value_counts(df, group, value)
    x = F.col(value).cast("double")
    # The distinct values of a group are few, so its spread is taken from their list in order.
    values = F.array_sort(F.collect_list(F.struct(x.alias("x"), F.col(ROWS).alias("n"))))
    squares = F.aggregate("_values", F.lit(0.0), lambda total, v: total + v["n"] * (v["x"] - F.col("_mean")) * (v["x"] - F.col("_mean")))
    stats = (df.groupBy(*group).agg(F.sum(ROWS).alias("_n"), mean(value).alias("_mean"), F.min(x).alias("_min"), F.max(x).alias("_max"), values.alias("_values"))
             .filter("_n > 1").withColumn("_sd", F.sqrt(squares / (F.col("_n") - 1))).drop("_values", "_mean")
             .filter(F.col("_sd") > 0)
             .withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))))
    distinct = df.select(*group, x.alias("_x"), F.col(ROWS).alias("_c"))
    grid = stats.select(*group, "_n", "_h", F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point", "_j"),
                        "_min", "_max").select(
        *group, "_n", "_h", F.col("point").cast("int").alias("point"),
        (F.col("_min") + (F.col("_max") - F.col("_min")) * F.col("_j") / F.lit(float(points - 1))).alias("x"))
    grid = broadcast_if_small(grid, _GROUP_STATS_MAX_ROWS)
    z = (F.col("x") - F.col("_x")) / F.col("_h")
    kernel = F.col("_c") * F.exp(-0.5 * z * z)
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return (distinct.join(grid, list(group), "inner")
            .groupBy(*group, "point", "x").agg((ordered_sum(kernel) / F.first(norm)).alias("density")))
