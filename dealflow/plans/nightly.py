"""The nightly run: extract the deals once, then write the tables of all reports from
that one state of the data.

A run writes its tables to new folders and, last of all, the list of them. Readers follow
the newest complete list, so they see one whole run or the one before, never a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.plans import coaches as C
from dealflow.plans import insurers as I
from dealflow.plans import territories as T
from dealflow.plans.extract import run_deal_facts
from dealflow.plans.reports import coach_sections, insurer_sections, lead_time_tables, territory_sections
from dealflow.session import materialize, output_dir, use_utc
from dealflow.sources.export import FACT_SCHEMA, latest_version, new_version, write_parquet_table
from dealflow.sources.tables import Tables

#: The tables that each report's screens show.
REPORT_TABLES = {
    "coach": """coach_revenue_mix coach_time_to_revenue coach_workload coach_stagnation coach_conversion
        coach_success_ratio phase_distribution phase_profile coach_case_detail""".split(),
    "lead_time": """completeness_audit negative_duration_audit lead_time_summary lead_time_histogram lead_time_density
        duration_box_stats longest_cases top_insurer_shares largest_insurers_share smallest_insurers_share insurer_lead_times
        overall_lead_time insurer_speed_extremes""".split(),
    "insurer": """insurer_kpis insurer_status_mix dropout_ranking slowest_insurers insurer_box_stats insurer_volume
        insurer_revenue billable_detail""".split(),
    "territory": "territory_kpis territory_points top_focus_territories top_bonus_territories top_remaining_packages".split(),
}
LISTING = "report string, table_name string, row_count bigint, path string"


def nightly_refresh(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Run the extract and write every report table under ``root``; returns the list of
    tables with their row counts. Without a qualifying deal nothing is written, the
    previous run stays current and the list is empty."""
    use_utc(spark)
    facts_path = run_deal_facts(spark, tables_dir, f"{root}/deal_facts")
    if facts_path is None:
        return spark.createDataFrame([], LISTING)
    t = Tables(spark, tables_dir)
    facts = spark.read.schema(FACT_SCHEMA).parquet(facts_path)
    leads = materialize(T.territory_leads(T.territory_dimension(t.postcode_areas), T.leads_per_pc4(facts)))
    sections = {
        "coach": coach_sections(materialize(C.report_view(facts))),
        "lead_time": lead_time_tables(t.invoiced_deals),
        "insurer": insurer_sections(materialize(I.policy_c(t.invoiced_deals, t.deals)), t.invoiced_deals),
        "territory": territory_sections(leads, T.package_labels(t.package_names), T.coach_roster(t.postcode_areas)),
    }
    run = new_version(f"{root}/tables")
    written = [("extract", "deal_facts_etl", facts.count(), facts_path)]
    for report, names in REPORT_TABLES.items():
        for name in names:
            path = f"{run}/{report}/{name}"
            write_parquet_table(sections[report][name], path)
            written.append((report, name, spark.read.parquet(path).count(), path))
    listing = new_version(f"{root}/runs")
    write_parquet_table(spark.createDataFrame(written, LISTING).coalesce(1), listing)
    return spark.read.schema(LISTING).parquet(listing)


def read_nightly_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A report table of the newest complete run."""
    listing = latest_version(spark, f"{root}/runs")
    row = listing and spark.read.schema(LISTING).parquet(listing).filter(f"table_name = '{name}'").first()
    return spark.read.parquet(row["path"]) if row else None


def nightly_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nightly_refresh(spark, tables_dir, output_dir(spark, "nightly")).select("report", "table_name", "row_count")
