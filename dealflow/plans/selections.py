"""Reports over a user's own selection: period, coaches, insurers or lead statuses.

Each report computes its base once and returns its sections in one long table.
Choosing coaches only picks rows: the benchmarks always rest on every coach.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.labels import days_label, euro_label, one_decimal_drop_zero, revenue_label
from dealflow.functions.rounding import round_half_even
from dealflow.plans import coaches as C
from dealflow.plans import insurers as I
from dealflow.plans import territories as T
from dealflow.plans.etl import deal_facts_from
from dealflow.session import materialize, use_utc
from dealflow.sources.tables import Tables

SECOND_HALF_2025 = (date(2025, 7, 1), date(2025, 12, 31))
LARGE_INSURERS = ("VGZ", "DSW", "CZ", "Menzis", "Unive", "Zilveren Kruis")


def _with_decimal(c: Column) -> Column:
    """A number as text that always keeps its one decimal."""
    return F.call_function("format_number", round_half_even(c, 1), F.lit("0.0"))


def coach_selection(view: DataFrame, coaches: Sequence[str] | None = None, days: int = 365,
                    active: bool = True) -> DataFrame:
    """Revenue, speed, workload, stagnation and conversion of the chosen coaches (by
    default the first two by name) beside the benchmarks, each value with its label.

    ``active`` chooses between active and closed deals for workload and stagnation.
    """
    if coaches is None:
        coaches = [r.coach for r in view.select("coach").distinct().orderBy("coach").limit(2).collect()]
    rows = C.period(view, days=days)
    count, work, revenue = C.coach_count(rows), C.workload_rows(rows, active), C.coach_revenue(rows)
    value, plain = F.col("value"), one_decimal_drop_zero(round_half_even("value", 1))
    sections = (
        ("revenue", C.coach_revenue_mix(revenue, C.revenue_benchmark(revenue)), "billing_type", "n",
         revenue_label(value, F.col("pct"), F.col("amount"))),
        ("time", C.coach_time_to_revenue(rows), "billing_type", "mean_days", plain),
        ("workload", C.coach_workload(work, count), "phase", "n", plain),
        ("stagnation", C.coach_stagnation(work), "phase", "mean_days", plain),
        ("conversion", C.coach_conversion(rows, count), "outcome", "n",
         F.concat(_with_decimal(value), F.lit(" ("), _with_decimal(F.col("pct")), F.lit("%)"))),
    )
    return reduce(DataFrame.unionByName, (
        C.select_coaches(df, coaches).withColumnRenamed(number, "value").select(
            F.lit(name).alias("section"), "coach", "is_benchmark", F.col(category).alias("category"),
            value.cast("double").alias("value"), label.alias("label"))
        for name, df, category, number, label in sections))


def _ranked(section: str, df: DataFrame, name: str, value: str, kind: str) -> DataFrame:
    return df.select(F.lit(section).alias("section"), "rank", F.col(name).alias("name"),
                     F.col(value).cast(kind).alias("value"))


def insurer_selection(classified: DataFrame, insurers: Sequence[str], start: date, end: date) -> DataFrame:
    """Key figures with their labels, and the four rankings, of the chosen insurers."""
    selected = I.selection(classified, insurers, start, end)
    supported = I.supported_insurers(selected)
    figures = (
        ("revenue", euro_label(F.col("revenue"))), ("mean_days", days_label(F.col("mean_days"))),
        ("dropout_pct", F.concat(F.call_function("format_number", F.col("dropout_pct"), F.lit("0.0")), F.lit("%"))),
        ("n", F.col("n").cast("string")),
    )
    kpi = I.insurer_kpis(selected).select(F.inline(F.array(*(
        F.struct(F.lit("kpi").alias("section"), F.lit(i).alias("rank"), F.lit(name).alias("name"),
                 F.col(name).cast("double").alias("value"), label.alias("label"))
        for i, (name, label) in enumerate(figures, 1)))))
    rankings = reduce(DataFrame.unionByName, (
        _ranked("dropout", I.dropout_ranking(supported), "insurer", "dropout_pct", "double"),
        _ranked("speed", I.slowest_insurers(supported), "insurer", "mean_days", "double"),
        _ranked("volume", I.insurer_volume(selected), "insurer", "n", "double"),
        _ranked("revenue", I.insurer_revenue(selected), "insurer", "revenue", "double")))
    return kpi.unionByName(rankings.withColumn("label", F.lit(None).cast("string")))


def territory_selection(leads: DataFrame, labels: DataFrame, k: int = 10) -> DataFrame:
    """Lead totals and the ``k`` territory holders with the most leads, per role."""
    kpi = T.territory_kpis(leads).select(F.inline(F.array(*(
        F.struct(F.lit("kpi").alias("section"), F.lit(i).alias("rank"), F.lit(name).alias("name"),
                 F.col(name).alias("leads"))
        for i, name in enumerate(("total_leads", "active_areas"), 1)))))
    return reduce(DataFrame.unionByName, (
        _ranked(section, top, "label", "leads", "bigint").withColumnRenamed("value", "leads")
        for section, top in (("focus", T.top_focus_territories(leads, k)), ("bonus", T.top_bonus_territories(leads, k)),
                             ("package", T.top_remaining_packages(leads, labels, k)))), kpi)


# ---- jobs over a folder of landed tables ------------------------------------------------

def coach_selection_report_job(spark: SparkSession, tables_dir: str, days: int = 365, active: bool = False,
                               coaches: Sequence[str] | None = None) -> DataFrame:
    """The coach report over a year, with closed deals as the workload."""
    use_utc(spark)
    view = C.report_view(deal_facts_from(Tables(spark, tables_dir)))
    used = materialize(view.select("coach", "createdate", "billing_type", "days_to_revenue", "is_won", "is_lost",
                                   "is_active", "phase", "days_in_phase"))
    return coach_selection(used, coaches, days, active)


def insurer_selection_report_job(spark: SparkSession, tables_dir: str, start: date = SECOND_HALF_2025[0],
                                 end: date = SECOND_HALF_2025[1], insurers: Sequence[str] = LARGE_INSURERS) -> DataFrame:
    """The insurer report of the large insurers for the second half of 2025."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return insurer_selection(materialize(I.policy_c(t.invoiced_deals, t.deals)), insurers, start, end)


def territory_selection_report_job(spark: SparkSession, tables_dir: str, start: date = SECOND_HALF_2025[0],
                                   end: date = SECOND_HALF_2025[1], statuses: Sequence[str] = ("verloren",),
                                   k: int = 20) -> DataFrame:
    """Where leads were lost in the second half of 2025."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    counts = T.leads_per_pc4(deal_facts_from(t), start, end, tuple(statuses))
    leads = materialize(T.territory_leads(T.territory_dimension(t.postcode_areas), counts))
    return territory_selection(leads, T.package_labels(t.package_names), k)
