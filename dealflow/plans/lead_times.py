"""Lead-time report over the billing spreadsheet.

A complete case has all four milestone dates (intake, approval, invoice,
guidance set). Three whole-day lead times are derived per complete case and
kept in long form ``(measure, days)``, so every statistic is one grouped
aggregation over ``measure`` instead of three copies of the same plan:

* v1: intake to approval, v2: approval to invoice, v3: intake to guidance set.

Negative lead times are counted by the audit and left out of distributions.

Every distribution is a function of how many cases have each number of days. The
whole report therefore scans the sheet once, keeps its milestones (``with_milestones``)
and counts the days once (``day_counts``); each section also accepts unprepared rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.config import DEFAULT_RULES, Rules
from dealflow.functions.labels import share_label
from dealflow.functions.rounding import round_half_even
from dealflow.functions.text import norm
from dealflow.functions.timestamps import floor_days, parse_sheet_date
from dealflow.operators.ranking import top_k
from dealflow.operators.stats import ROWS, box_stats, histogram, kernel_density, mean, quantiles, value_counts, with_group_stats
from dealflow.session import use_utc
from dealflow.sources.tables import Tables

MEASURES = ("v1", "v2", "v3")
MILESTONES = ("intake_datum", "mag_gedeclareerd_worden_datum", "factuurdatum", "hoeveelheid_begeleiding_set_op")
TRUE_TOKENS = ("true", "1", "yes")


def align_columns(invoiced: DataFrame) -> DataFrame:
    """Accept the older spelling of the approval column when the new one is absent."""
    if "mag_gedeclareerd_worden_datum" not in invoiced.columns and "mag_worden_gedeclareerd_datum" in invoiced.columns:
        return invoiced.withColumnRenamed("mag_worden_gedeclareerd_datum", "mag_gedeclareerd_worden_datum")
    return invoiced


def with_milestones(invoiced: DataFrame) -> DataFrame:
    """Parsed milestone dates (``*_ts``) and the completeness flag; rows that have
    them are returned as they are."""
    if "is_complete" in invoiced.columns:
        return invoiced
    df = align_columns(invoiced)
    df = df.withColumns({f"{m}_ts": parse_sheet_date(F.col(m)) for m in MILESTONES})
    complete = None
    for m in MILESTONES:
        c = F.col(f"{m}_ts").isNotNull()
        complete = c if complete is None else complete & c
    return df.withColumn("is_complete", complete)


def complete_cases(invoiced: DataFrame) -> DataFrame:
    return with_milestones(invoiced).filter(F.col("is_complete"))


def lead_times(invoiced: DataFrame) -> DataFrame:
    """Three rows per complete case: ``deal_id, verzekeraar, measure, days``."""
    intake, approval = F.col("intake_datum_ts"), F.col("mag_gedeclareerd_worden_datum_ts")
    invoice, guidance = F.col("factuurdatum_ts"), F.col("hoeveelheid_begeleiding_set_op_ts")
    spans = F.array(
        F.struct(F.lit("v1").alias("measure"), floor_days(approval, intake).alias("days")),
        F.struct(F.lit("v2").alias("measure"), floor_days(invoice, approval).alias("days")),
        F.struct(F.lit("v3").alias("measure"), floor_days(guidance, intake).alias("days")),
    )
    return (complete_cases(invoiced).select("deal_id", "verzekeraar", F.explode(spans).alias("s"))
            .select("deal_id", "verzekeraar", "s.measure", "s.days"))


def day_counts(times: DataFrame) -> DataFrame:
    """How many cases have each number of days: ``measure, days`` and the count."""
    return value_counts(times, ["measure"], "days")


def valid_lead_times(times: DataFrame) -> DataFrame:
    return times.filter(F.col("days") >= 0)


def _per_measure(values: dict[str, Column]) -> Column:
    """Explode one aggregated row into a row per measure (always all three)."""
    return F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in values.items()]))


def completeness_audit(invoiced: DataFrame) -> DataFrame:
    """Total, complete and dropped invoiced rows (duplicates counted)."""
    m = with_milestones(invoiced)
    return m.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_complete")).alias("complete")) \
        .withColumn("dropped", F.col("total") - F.col("complete"))


def negative_duration_audit(times: DataFrame) -> DataFrame:
    """Negative lead times per measure, zero when there are none."""
    negative = F.when(F.col("days") < 0, F.col(ROWS))
    agg = day_counts(times).agg(*[F.coalesce(F.sum(F.when(F.col("measure") == m, negative)), F.lit(0)).alias(m) for m in MEASURES])
    return agg.select(_per_measure({m: F.col(m) for m in MEASURES}).alias("r")) \
        .select("r.measure", F.col("r.value").cast("bigint").alias("negative"))


def lead_time_summary(times: DataFrame) -> DataFrame:
    """n, mean and percentiles (rounded half to even) plus quantile band counts.

    Bands count against the unrounded percentiles. A measure without rows has
    n = 0 and null statistics.
    """
    valid = valid_lead_times(day_counts(times))
    probs = {"p10": 0.1, "p25": 0.25, "median": 0.5, "p75": 0.75, "p90": 0.9}
    q = quantiles(valid, ["measure"], "days", probs)
    d = F.col("days")
    bands = with_group_stats(valid, q, ["measure"]).groupBy("measure").agg(
        F.sum(F.when((d >= F.col("p25")) & (d <= F.col("p75")), F.col(ROWS)).otherwise(0)).alias("in_iqr"),
        F.sum(F.when((d >= F.col("p10")) & (d <= F.col("p90")), F.col(ROWS)).otherwise(0)).alias("in_p10_p90"))
    stats = q.join(bands, "measure", "left")
    spine = valid.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m) for m in MEASURES])).alias("measure"))
    return spine.join(stats, "measure", "left").select(
        "measure",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        round_half_even(F.col("mean"), 1).alias("mean"),
        *[round_half_even(F.col(c), 1).alias(c) for c in ("median", "p10", "p25", "p75", "p90")],
        F.col("in_iqr").cast("bigint").alias("in_iqr"),
        F.col("in_p10_p90").cast("bigint").alias("in_p10_p90"))


def lead_time_histogram(times: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(valid_lead_times(times), ["measure"], "days", bins)


def lead_time_density(times: DataFrame, points: int = 200) -> DataFrame:
    return kernel_density(valid_lead_times(times), ["measure"], "days", points)


def duration_box_stats(times: DataFrame) -> DataFrame:
    return box_stats(valid_lead_times(times), ["measure"], "days")


def longest_cases(times: DataFrame, k: int = 10) -> DataFrame:
    """The k longest non-negative cases per measure, ties by deal id."""
    ranked = top_k(valid_lead_times(times), [F.col("days").desc(), F.col("deal_id").asc()], k, "rank",
                   group=["measure"])
    return ranked.select("measure", "rank", "deal_id", "verzekeraar", "days")


def insurer_shares(invoiced: DataFrame) -> DataFrame:
    """Billable complete cases per raw insurer and their share of all of them.

    Cases with no insurer count in the total only.
    """
    billable = complete_cases(invoiced).filter(norm("declarabel_status").isin(*TRUE_TOKENS))
    counts = billable.groupBy("verzekeraar").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("share", F.col("n") / total)
            .filter(F.col("verzekeraar").isNotNull()))


def top_insurer_shares(shares: DataFrame, k: int = 10) -> DataFrame:
    top = top_k(shares, [F.col("n").desc(), F.col("verzekeraar").asc()], k)
    return top.select("rank", "verzekeraar", "n", round_half_even(F.col("share") * 100.0, 1).alias("pct"))


def _rebased(rows: DataFrame) -> DataFrame:
    return rows.select("verzekeraar", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def largest_insurers_share(shares: DataFrame, k: int = 5) -> DataFrame:
    """The k largest insurers with shares re-based on those k."""
    return _rebased(top_k(shares, [F.col("n").desc(), F.col("verzekeraar").asc()], k))


def smallest_insurers_share(shares: DataFrame, k: int = 5, min_n: int = 30) -> DataFrame:
    """The k smallest insurers with at least ``min_n`` cases, shares re-based."""
    big_enough = shares.filter(F.col("n") >= min_n)
    return _rebased(top_k(big_enough, [F.col("n").asc(), F.col("verzekeraar").asc()], k))


def insurer_lead_times(times: DataFrame, min_n: int = 30) -> DataFrame:
    """Mean intake-to-guidance days per insurer with at least ``min_n`` cases."""
    v3 = valid_lead_times(times).filter((F.col("measure") == "v3") & F.col("verzekeraar").isNotNull())
    per = (v3.groupBy("verzekeraar").agg(F.count(F.lit(1)).alias("n"),
                                         round_half_even(F.avg("days"), 1).alias("mean_days"))
           .filter(F.col("n") >= min_n))
    w = Window.orderBy(F.col("mean_days").asc(), F.col("verzekeraar").asc())
    return per.withColumn("rank", F.row_number().over(w).cast("int"))


def overall_lead_time(times: DataFrame) -> DataFrame:
    """Unrounded mean intake-to-guidance days over all valid cases."""
    v3 = valid_lead_times(day_counts(times)).filter(F.col("measure") == "v3")
    return v3.agg(F.coalesce(F.sum(ROWS), F.lit(0)).alias("n"), mean("days").alias("mean_days"))


def insurer_speed_extremes(per_insurer: DataFrame, k: int = 5) -> DataFrame:
    """The k fastest and k slowest insurers; an insurer may be on both sides."""
    cols = ["verzekeraar", "n", "mean_days"]
    fast = top_k(per_insurer.select(*cols), [F.col("mean_days").asc(), F.col("verzekeraar").asc()], k, "position")
    slow = top_k(per_insurer.select(*cols), [F.col("mean_days").desc(), F.col("verzekeraar").asc()], k, "position")
    return (fast.select(F.lit("fastest").alias("side"), "position", *cols)
            .unionByName(slow.select(F.lit("slowest").alias("side"), "position", *cols)))


# ---- jobs over a folder of landed tables ------------------------------------------------

def _invoiced(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return Tables(spark, tables_dir).invoiced_deals


def lead_times_job(spark, tables_dir):
    return lead_times(_invoiced(spark, tables_dir))


def completeness_audit_job(spark, tables_dir):
    return completeness_audit(_invoiced(spark, tables_dir))


def negative_duration_audit_job(spark, tables_dir):
    return negative_duration_audit(lead_times(_invoiced(spark, tables_dir)))


def lead_time_summary_job(spark, tables_dir):
    return lead_time_summary(lead_times(_invoiced(spark, tables_dir)))


def lead_time_histogram_job(spark, tables_dir):
    return lead_time_histogram(lead_times(_invoiced(spark, tables_dir)))


def lead_time_density_job(spark, tables_dir):
    return lead_time_density(lead_times(_invoiced(spark, tables_dir)))


def duration_box_stats_job(spark, tables_dir):
    return duration_box_stats(lead_times(_invoiced(spark, tables_dir)))


def longest_cases_job(spark, tables_dir):
    return longest_cases(lead_times(_invoiced(spark, tables_dir)))


def insurer_shares_job(spark, tables_dir):
    return insurer_shares(_invoiced(spark, tables_dir))


def top_insurer_shares_job(spark, tables_dir):
    return top_insurer_shares(insurer_shares(_invoiced(spark, tables_dir)))


def top_insurer_share_labels_job(spark, tables_dir):
    """The ten largest insurers with their bar labels, ``n (pct%)``."""
    top = top_insurer_shares_job(spark, tables_dir)
    return top.withColumn("label", share_label(F.col("n"), F.col("pct")))


def largest_insurers_share_job(spark, tables_dir):
    return largest_insurers_share(insurer_shares(_invoiced(spark, tables_dir)))


def smallest_insurers_share_job(spark, tables_dir):
    return smallest_insurers_share(insurer_shares(_invoiced(spark, tables_dir)))


def insurer_lead_times_job(spark, tables_dir):
    return insurer_lead_times(lead_times(_invoiced(spark, tables_dir)))


def overall_lead_time_job(spark, tables_dir):
    return overall_lead_time(lead_times(_invoiced(spark, tables_dir)))


def insurer_speed_extremes_job(spark, tables_dir):
    return insurer_speed_extremes(insurer_lead_times(lead_times(_invoiced(spark, tables_dir))))
