"""Whole reports: every section of a report from one shared, materialised base.

A report's sections all read the same derived table (the coach view, the
complete lead times, the classified invoice rows, the area leads). That base is
checkpointed once to the shared checkpoint folder, so the sections neither
recompute the extract nor depend on a long lineage if an executor is lost.
The sections are returned together in long form: ``section`` names the
section and ``row`` holds the section's row as JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.plans import coaches as C
from dealflow.plans import insurers as I
from dealflow.plans import lead_times as L
from dealflow.plans import territories as T
from dealflow.plans.etl import deal_facts_from
from dealflow.session import materialize, use_utc
from dealflow.sources.tables import Tables


def as_long(sections: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in sections.items():
        part = df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


def coach_sections(view: DataFrame) -> dict[str, DataFrame]:
    p = C.period(view)
    count = C.coach_count(p)
    work = C.workload_rows(p)
    rev = C.coach_revenue(p)
    bench = C.revenue_benchmark(rev)
    profile = C.phase_profile(work, count)
    return {
        "coach_revenue": rev, "revenue_benchmark": bench, "coach_revenue_mix": C.coach_revenue_mix(rev, bench),
        "coach_time_to_revenue": C.coach_time_to_revenue(p), "coach_count": count,
        "coach_workload": C.coach_workload(work, count), "coach_stagnation": C.coach_stagnation(work),
        "coach_conversion": C.coach_conversion(p, count), "coach_success_ratio": C.coach_success_ratio(p),
        "phase_distribution": C.phase_distribution(work), "phase_profile": profile,
        "phase_profile_wide": C.phase_profile_wide(profile), "coach_case_detail": C.coach_case_detail(work),
        "filter_domains": C.filter_domains(view),
    }


def lead_time_sections(invoiced: DataFrame, times: DataFrame, counts: DataFrame) -> dict[str, DataFrame]:
    """``invoiced`` has its milestones; ``counts`` are the day counts of ``times``."""
    shares = L.insurer_shares(invoiced)
    per_insurer = L.insurer_lead_times(times)
    return {
        "completeness_audit": L.completeness_audit(invoiced),
        "negative_duration_audit": L.negative_duration_audit(counts),
        "lead_time_summary": L.lead_time_summary(counts), "lead_time_histogram": L.lead_time_histogram(counts),
        "lead_time_density": L.lead_time_density(counts), "duration_box_stats": L.duration_box_stats(counts),
        "longest_cases": L.longest_cases(times), "insurer_shares": shares,
        "top_insurer_shares": L.top_insurer_shares(shares), "largest_insurers_share": L.largest_insurers_share(shares),
        "smallest_insurers_share": L.smallest_insurers_share(shares), "insurer_lead_times": per_insurer,
        "overall_lead_time": L.overall_lead_time(counts),
        "insurer_speed_extremes": L.insurer_speed_extremes(per_insurer),
    }


def insurer_sections(classified: DataFrame, invoiced: DataFrame) -> dict[str, DataFrame]:
    defaults = I.default_insurers(invoiced)
    selected = I.selection(classified, defaults)
    supported = I.supported_insurers(selected)
    return {
        "default_insurers": defaults, "insurer_kpis": I.insurer_kpis(selected),
        "insurer_volume": I.insurer_volume(selected), "insurer_revenue": I.insurer_revenue(selected),
        "billable_detail": I.billable_detail(selected), "insurer_status_mix": I.insurer_status_mix(supported),
        "dropout_ranking": I.dropout_ranking(supported), "slowest_insurers": I.slowest_insurers(supported),
        "insurer_box_stats": I.insurer_box_stats(supported),
    }


def territory_sections(leads: DataFrame, labels: DataFrame, roster: DataFrame) -> dict[str, DataFrame]:
    first = roster.agg(F.min("coach")).scalar()
    return {
        "territory_kpis": T.territory_kpis(leads), "territory_points": T.territory_points(leads),
        "coach_territory_points": T.territory_points(leads, first),
        "coach_territory_detail": T.coach_territory_detail(leads, first),
        "top_focus_territories": T.top_focus_territories(leads),
        "top_bonus_territories": T.top_bonus_territories(leads),
        "top_remaining_packages": T.top_remaining_packages(leads, labels), "coach_roster": roster,
    }


def coach_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    view = materialize(C.report_view(deal_facts_from(Tables(spark, tables_dir))))
    return as_long(coach_sections(view))


def lead_time_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return as_long(lead_time_tables(Tables(spark, tables_dir).invoiced_deals))


def lead_time_tables(invoiced: DataFrame) -> dict[str, DataFrame]:
    """The report's sections from one scan of the sheet."""
    cases = materialize(L.with_milestones(invoiced).select(
        "deal_id", "verzekeraar", "declarabel_status", "is_complete", *(f"{m}_ts" for m in L.MILESTONES)))
    times = L.lead_times(cases)
    return lead_time_sections(cases, times, materialize(L.day_counts(times)))


def insurer_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    classified = materialize(I.policy_c(t.invoiced_deals, t.deals))
    return as_long(insurer_sections(classified, t.invoiced_deals))


def territory_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    leads = materialize(T.territory_leads(T.territory_dimension(t.postcode_areas),
                                          T.leads_per_pc4(deal_facts_from(t))))
    return as_long(territory_sections(leads, T.package_labels(t.package_names), T.coach_roster(t.postcode_areas)))
