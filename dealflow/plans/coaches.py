"""Coach report: revenue, time to revenue, workload, stagnation, conversion and
phase profile per coach, each against a benchmark.

Everything starts from the deal fact table. ``report_view`` adds the coach
report's own rules (policy B billing and funnel phases) in one projection; the
sections are grouped aggregations over it, with benchmark rows appended as an
extra "coach". The per-coach numbers are independent of which coaches a user
selects; ``select_coaches`` only filters rows and never moves a benchmark.

Four benchmark formulas are in use, deliberately:
* revenue: mean of per-coach totals over the coaches that have the type;
* time to revenue: unweighted mean of the rounded per-coach means;
* workload and conversion counts: pooled count divided by the coach count;
* idle days: pooled mean over all deals.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.config import BENCHMARK_COACH, DEFAULT_RULES, OTHER_PHASE, Rules
from dealflow.functions.rounding import round_binary, round_half_even
from dealflow.functions.labels import count_with_pct, format_report, revenue_label
from dealflow.operators.billing import DROPOUT_B, FULL_B, with_policy_b
from dealflow.operators.phases import phase_flow, phase_moves, with_phase
from dealflow.operators.ranking import number_within
from dealflow.plans.etl import deal_facts_from
from dealflow.session import materialize, use_utc
from dealflow.sources.crm import stage_entry_times
from dealflow.sources.tables import Tables

ORGANISATION = "Organisatie"


def report_view(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fact rows with policy B billing, won/lost flags, phase and idle days."""
    return with_phase(with_policy_b(facts, rules), rules)


def period(view: DataFrame, rules: Rules = DEFAULT_RULES, days: int | None = None) -> DataFrame:
    """Deals created in the last ``days`` before ``as_of`` (no upper bound)."""
    days = rules.recent_days if days is None else days
    if not 1 <= days <= 365:
        raise ValueError("days must be between 1 and 365")
    start = rules.as_of - timedelta(days=days)
    return view.filter(F.col("createdate") >= F.lit(start))


def _tariff(rules: Rules) -> Column:
    return (F.when(F.col("billing_type") == FULL_B, F.lit(rules.tariff_full))
            .when(F.col("billing_type") == DROPOUT_B, F.lit(rules.tariff_dropout)))


def coach_revenue(period_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Billable cases, tariff and amount per coach and billing type."""
    billable = period_rows.filter(F.col("billing_type").isin(FULL_B, DROPOUT_B))
    return (billable.groupBy("coach", "billing_type").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("tariff", _tariff(rules))
            .withColumn("amount", F.col("n") * F.col("tariff")))


def revenue_benchmark(revenue: DataFrame) -> DataFrame:
    """Average coach (among coaches with the type): count to 0.1, amount to whole euros."""
    return revenue.groupBy("billing_type").agg(
        round_half_even(F.avg("n"), 1).alias("mean_n"),
        round_half_even(F.avg("amount"), 0).alias("mean_amount"),
    )


def coach_revenue_mix(revenue: DataFrame, benchmark: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each type's share of a coach's billable count, benchmark as an extra coach.
    Shares are taken from whole tenths, so that exact ties round to even."""
    coaches = revenue.select("coach", F.lit(False).alias("is_benchmark"), "billing_type",
                             F.col("n").cast("double").alias("n"), "tariff", "amount")
    bench = benchmark.select(F.lit(BENCHMARK_COACH).alias("coach"), F.lit(True).alias("is_benchmark"),
                             "billing_type", F.col("mean_n").alias("n"), _tariff(rules).alias("tariff"),
                             F.col("mean_amount").alias("amount"))
    both = coaches.unionByName(bench)
    tenths = _tenths(F.col("n"))
    total = F.sum(tenths).over(Window.partitionBy("coach", "is_benchmark"))
    return both.withColumn("pct", round_half_even(tenths * 100.0 / total, 1))


def _tenths(c: Column) -> Column:
    """A one-decimal value as an exact count of tenths, for exact sums and means."""
    return F.rint(c * 10.0).cast("bigint")


def coach_time_to_revenue(period_rows: DataFrame) -> DataFrame:
    """Mean days to revenue per coach and type; benchmark = mean of rounded coach means."""
    rows = period_rows.filter(F.col("billing_type").isin(FULL_B, DROPOUT_B)
                              & F.col("days_to_revenue").isNotNull())
    per_coach = rows.groupBy("coach", "billing_type").agg(
        (F.rint(F.avg(_tenths(F.col("days_to_revenue")))) / 10.0).alias("mean_days"))
    bench = per_coach.groupBy("billing_type").agg(
        (F.rint(F.avg(_tenths(F.col("mean_days")))) / 10.0).alias("mean_days"))
    return (per_coach.select("coach", F.lit(False).alias("is_benchmark"), "billing_type", "mean_days")
            .unionByName(bench.select(F.lit(BENCHMARK_COACH).alias("coach"), F.lit(True).alias("is_benchmark"),
                                      "billing_type", "mean_days")))


def coach_count(period_rows: DataFrame) -> DataFrame:
    """One row: distinct coaches in the period (at least 1), the benchmark denominator."""
    return period_rows.agg(F.greatest(F.count_distinct("coach"), F.lit(1)).cast("bigint").alias("coach_count"))


def workload_rows(period_rows: DataFrame, active: bool = True) -> DataFrame:
    """Active deals of the period, or only the inactive ones when ``active`` is false."""
    return period_rows.filter(F.col("is_active") == F.lit(active))


def coach_workload(workload: DataFrame, count: DataFrame) -> DataFrame:
    """Deals per coach and phase (Overig kept); benchmark = pooled count / coach count."""
    per_coach = workload.groupBy("coach", "phase").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pooled = workload.groupBy("phase").agg(
        (F.count(F.lit(1)) / count.select(F.col("coach_count").cast("double")).scalar()).alias("n"))
    return (per_coach.select("coach", F.lit(False).alias("is_benchmark"), "phase", "n")
            .unionByName(pooled.select(F.lit(BENCHMARK_COACH).alias("coach"), F.lit(True).alias("is_benchmark"),
                                       "phase", "n")))


def coach_stagnation(workload: DataFrame) -> DataFrame:
    """Mean idle days per coach and phase; benchmark = pooled mean over all deals."""
    per_coach = workload.groupBy("coach", "phase").agg(round_half_even(F.avg("days_in_phase"), 1).alias("mean_days"))
    pooled = workload.groupBy("phase").agg(round_half_even(F.avg("days_in_phase"), 1).alias("mean_days"))
    return (per_coach.select("coach", F.lit(False).alias("is_benchmark"), "phase", "mean_days")
            .unionByName(pooled.select(F.lit(BENCHMARK_COACH).alias("coach"), F.lit(True).alias("is_benchmark"),
                                       "phase", "mean_days")))


def _won_lost(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(F.count_if(F.col("is_won")).alias("won"),
                               F.count_if(F.col("is_lost")).alias("lost"))


def _outcome_rows(df: DataFrame, n_won: Column, n_lost: Column) -> DataFrame:
    total = F.col("won") + F.col("lost")
    return (df.filter(total > 0)
            .select("coach", "is_benchmark", F.explode(F.array(
                F.struct(F.lit("Gewonnen").alias("outcome"), n_won.alias("n"),
                         (F.col("won") * 100.0 / total).alias("pct")),
                F.struct(F.lit("Verloren").alias("outcome"), n_lost.alias("n"),
                         (F.col("lost") * 100.0 / total).alias("pct")),
            )).alias("o"))
            .select("coach", "is_benchmark", "o.outcome", "o.n", "o.pct"))


def coach_conversion(period_rows: DataFrame, count: DataFrame) -> DataFrame:
    """Won and lost counts and shares per coach; benchmark counts are pooled / coach count."""
    per_coach = _won_lost(period_rows, ["coach"]).withColumn("is_benchmark", F.lit(False))
    coaches = _outcome_rows(per_coach, F.col("won").cast("double"), F.col("lost").cast("double"))
    denom = count.select(F.col("coach_count").cast("double")).scalar()
    pooled = (_won_lost(period_rows, []).withColumn("coach", F.lit(BENCHMARK_COACH))
              .withColumn("is_benchmark", F.lit(True)))
    bench = _outcome_rows(pooled, round_binary(F.col("won") / denom, 1), round_binary(F.col("lost") / denom, 1))
    return coaches.unionByName(bench)


def coach_success_ratio(period_rows: DataFrame) -> DataFrame:
    """Won / (won + lost) in percent per coach; 0 when a coach has neither."""
    wl = _won_lost(period_rows, ["coach"])
    ratio = F.try_divide(F.col("won") * 100.0, (F.col("won") + F.col("lost")).cast("double"))
    return wl.select("coach", F.coalesce(round_half_even(ratio, 1), F.lit(0.0)).alias("success_pct"))


def _phase_grid(keys: DataFrame, rules: Rules) -> DataFrame:
    """Every key row repeated for the eleven phases (a fixed fan-out of 11)."""
    phases = F.array(*[F.struct(F.lit(i).alias("phase_order"), F.lit(p).alias("phase"))
                       for i, (p, _) in enumerate(rules.phases)])
    return keys.select("*", F.explode(phases).alias("_p")).select(
        *keys.columns, F.col("_p.phase_order").cast("int").alias("phase_order"), "_p.phase")


def phase_distribution(workload: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count and share of workload deals in each of the eleven phases, zero-filled.

    Overig has no row and is left out of the total.
    """
    counts = workload.filter(F.col("phase") != OTHER_PHASE).groupBy("phase").agg(F.count(F.lit(1)).alias("n"))
    one = workload.sparkSession.range(1).select(F.lit(1).alias("_one"))
    grid = _phase_grid(one, rules).drop("_one")
    joined = grid.join(counts, "phase", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy())
    return joined.select("phase_order", "phase", "n",
                         F.when(total > 0, F.col("n") * 100.0 / total).alias("pct"))


def phase_profile(workload: DataFrame, count: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per coach and for the organisation: count, share and mean idle days per phase.

    Counts are divided by the scope's denominator (1 per coach, the coach count
    for the organisation) and rounded; shares are of the sum of rounded counts
    including Overig; phases without deals are null.
    """
    denom = count.select(F.col("coach_count").cast("double")).scalar()
    per_coach = workload.groupBy(F.col("coach").alias("scope"), "phase").agg(
        F.count(F.lit(1)).cast("double").alias("_n"), F.avg("days_in_phase").alias("_days"))
    org = workload.groupBy("phase").agg(
        (F.count(F.lit(1)) / denom).alias("_n"), F.avg("days_in_phase").alias("_days")
    ).withColumn("scope", F.lit(ORGANISATION))
    stats = per_coach.unionByName(org).withColumn("n", round_half_even(F.col("_n"), 1))
    scope_total = F.sum(_tenths(F.col("n"))).over(Window.partitionBy("scope"))
    stats = stats.select("scope", "phase", "n",
                         round_half_even(_tenths(F.col("n")) * 100.0 / scope_total, 1).alias("pct"),
                         round_half_even(F.col("_days"), 1).alias("mean_days"))
    organisation = workload.sparkSession.range(1).select(F.lit(ORGANISATION).alias("scope"))
    scopes = stats.select("scope").unionByName(organisation).distinct()
    return (_phase_grid(scopes, rules).join(stats, ["scope", "phase"], "left")
            .select("scope", "phase_order", "phase", "n", "pct", "mean_days"))


def phase_profile_wide(profile: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The phase profile as three metric rows per scope with one column per phase."""
    longer = profile.select("scope", "phase", F.explode(F.array(
        F.struct(F.lit(0).alias("metric_order"), F.lit("Aantal deals").alias("metric"), F.col("n").alias("value")),
        F.struct(F.lit(1).alias("metric_order"), F.lit("Percentage (%)").alias("metric"), F.col("pct").alias("value")),
        F.struct(F.lit(2).alias("metric_order"), F.lit("Gem. dagen stilstand").alias("metric"),
                 F.col("mean_days").alias("value")),
    )).alias("m")).select("scope", "phase", "m.metric_order", "m.metric", "m.value")
    phases = [p for p, _ in rules.phases]
    return longer.groupBy("scope", "metric_order", "metric").pivot("phase", phases).agg(F.first("value"))


def coach_case_detail(workload: DataFrame) -> DataFrame:
    """Workload deals per coach, longest idle first, numbered within the coach."""
    rows = workload.select("coach", "deal_id", "phase", "days_in_phase", "createdate")
    numbered = number_within(rows, ["coach"], [F.col("days_in_phase").desc(), F.col("deal_id").asc()])
    return numbered.select("coach", "position", "deal_id", "phase", "days_in_phase", "createdate")


def filter_domains(view: DataFrame) -> DataFrame:
    """Earliest and latest creation time and the sorted distinct coaches.

    The coach list is built from distinct values first, so its size is the
    number of coaches, not of deals.
    """
    bounds = view.agg(F.min("createdate").alias("earliest"), F.max("createdate").alias("latest"))
    coaches = view.select("coach").distinct().agg(F.sort_array(F.collect_list("coach")).alias("coaches"))
    return bounds.select("earliest", "latest", coaches.select("coaches").scalar().alias("coaches"))


def select_coaches(df: DataFrame, coaches: Sequence[str], column: str = "coach") -> DataFrame:
    """Keep the chosen coaches plus benchmark rows; applied after all benchmarks."""
    keep = F.col(column).isin(*coaches)
    if "is_benchmark" in df.columns:
        keep = keep | F.col("is_benchmark")
    return df.filter(keep)


# ---- jobs over a folder of landed tables ------------------------------------------------

def _view(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    use_utc(spark)
    return report_view(deal_facts_from(Tables(spark, tables_dir), rules), rules)


def deal_phase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _view(spark, tables_dir).select("deal_id", "coach", "is_active", "phase", "phase_order", "days_in_phase")


def phase_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between funnel phases per month, from the deals' stage entry times."""
    use_utc(spark)
    return phase_flow(phase_moves(stage_entry_times(Tables(spark, tables_dir).deals)))


def policy_b_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _view(spark, tables_dir).select("deal_id", "coach", "billable_date", "billing_type", "days_to_revenue",
                                           "is_won", "is_lost")


def _period(spark, tables_dir):
    return period(_view(spark, tables_dir))


def _stored_period(spark, tables_dir):
    """The period's few columns that workload and conversion count, stored once
    because each benchmark passes over them again."""
    return materialize(_period(spark, tables_dir).select(
        "coach", "is_active", "phase", "days_in_phase", "is_won", "is_lost"))


def coach_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coach_revenue(_period(spark, tables_dir))


def revenue_benchmark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_benchmark(coach_revenue(_period(spark, tables_dir)))


def coach_revenue_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rev = coach_revenue(_period(spark, tables_dir))
    return coach_revenue_mix(rev, revenue_benchmark(rev))


def coach_revenue_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue mix with its bar labels: count and share, then whole euros."""
    mix = coach_revenue_mix_job(spark, tables_dir)
    return mix.withColumn("label", revenue_label(F.col("n"), F.col("pct"), F.col("amount")))


def coach_time_to_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coach_time_to_revenue(_period(spark, tables_dir))


def coach_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coach_count(_period(spark, tables_dir))


def coach_workload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _stored_period(spark, tables_dir)
    return coach_workload(workload_rows(p), coach_count(p))


def coach_stagnation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coach_stagnation(workload_rows(_stored_period(spark, tables_dir)))


def coach_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _stored_period(spark, tables_dir)
    return coach_conversion(p, coach_count(p))


def coach_success_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coach_success_ratio(_period(spark, tables_dir))


def phase_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phase_distribution(workload_rows(_period(spark, tables_dir)))


def phase_distribution_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The funnel distribution with its bar labels, ``n (p%)``; an empty
    funnel shows ``0 (0.0%)``."""
    dist = phase_distribution_job(spark, tables_dir)
    return dist.withColumn("label", count_with_pct(F.col("n"), F.coalesce(F.col("pct"), F.lit(0.0))))


def phase_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _stored_period(spark, tables_dir)
    return phase_profile(workload_rows(p), coach_count(p))


def phase_profile_wide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _stored_period(spark, tables_dir)
    return phase_profile_wide(phase_profile(workload_rows(p), coach_count(p)))


def phase_profile_display_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide phase profile as the report shows it: numbers with one decimal,
    a final ``.0`` dropped, missing values as ``-``."""
    return format_report(phase_profile_wide_job(spark, tables_dir))


def coach_case_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coach_case_detail(workload_rows(_period(spark, tables_dir)))


def filter_domains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_domains(_view(spark, tables_dir))
