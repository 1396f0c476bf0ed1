"""Jobs of the extract step: readers of landed tables, the enrichment views of
extracted deals, and the fact table written as Parquet and as ``;`` text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.config import DEFAULT_RULES, Rules
from dealflow.functions.timestamps import parse_crm_timestamp
from dealflow.operators.billing import with_days_to_billable, with_policy_a
from dealflow.operators.enrich import with_first_guidance_set, with_stage_context, with_time_in_stage
from dealflow.plans.etl import FACT_COLUMNS, deal_facts, extracted_deals
from dealflow.session import output_dir, use_utc
from dealflow.sources import crm
from dealflow.sources.export import (
    FACT_SCHEMA, latest_version, new_version, read_semicolon_csv, write_parquet_table, write_semicolon_csv,
)
from dealflow.sources.tables import Tables


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def read_deals_job(spark, tables_dir):
    return crm.read_deals(_tables(spark, tables_dir).deals)


def deal_times_job(spark, tables_dir):
    return crm.deal_times(_tables(spark, tables_dir).deals)


def read_contacts_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return crm.read_contacts(t.contacts, extracted_deals(t.deals))


def read_owners_job(spark, tables_dir):
    return crm.read_owners(_tables(spark, tables_dir).owners)


def property_history_job(spark, tables_dir):
    return crm.property_history(_tables(spark, tables_dir).deal_history)


def stage_dimension_job(spark, tables_dir):
    return crm.stage_dimension(_tables(spark, tables_dir).pipelines)


def deals_in_context(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return with_stage_context(extracted_deals(t.deals, rules), crm.stage_dimension(t.pipelines),
                              crm.callback_pipeline(t.pipelines, rules), crm.read_owners(t.owners), rules)


def deal_stage_context_job(spark, tables_dir):
    return deals_in_context(_tables(spark, tables_dir)).select(
        "deal_id", "dealstage", "dealstage_label", "stage_probability", "pipeline_id", "pipeline_label",
        "is_callback", "coach_naam", "coach_attribuut", "status_bucket")


def time_in_stage_job(spark, tables_dir):
    d = with_time_in_stage(extracted_deals(_tables(spark, tables_dir).deals))
    return d.select("deal_id", "seconds_in_stage", "time_in_stage", "date_entered_stage", "date_exited_stage")


def first_guidance_set_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    d = with_first_guidance_set(extracted_deals(t.deals), t.deal_history)
    return d.filter(F.col("hoeveelheid_begeleiding").isNotNull()
                    & ~crm.is_blank("hoeveelheid_begeleiding")).select("deal_id", "first_set")


def policy_a_billing_job(spark, tables_dir):
    d = with_policy_a(extracted_deals(_tables(spark, tables_dir).deals))
    return d.select("deal_id", "record_valid", "declarabel_status", "declarabel_type")


def days_to_billable_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    d = with_days_to_billable(with_first_guidance_set(with_policy_a(deals_in_context(t)), t.deal_history))
    return d.select("deal_id", "declarabel_op", "days_to_declarable")


def any_deal_in_window(deals: DataFrame, rules: Rules = DEFAULT_RULES) -> bool:
    """Whether the extraction window holds at least one deal (stops at the first)."""
    created = parse_crm_timestamp(crm.prop("createdate"))
    hit = deals.filter(F.col("deal_id").isNotNull() & (created >= F.lit(rules.since)) & (created < F.lit(rules.as_of)))
    return hit.limit(1).count() > 0


def run_deal_facts(spark: SparkSession, tables_dir: str, root: str, rules: Rules = DEFAULT_RULES) -> str | None:
    """Write the fact table as a new version under ``root``, which then replaces
    the previous run's for every reader (``read_deal_facts``).

    Writes nothing (the previous version stays current) when no deal qualifies.
    Returns the written folder, or None.
    """
    t = _tables(spark, tables_dir)
    if not any_deal_in_window(t.deals, rules):
        return None
    facts = deal_facts(t.deals, t.pipelines, t.owners, t.contacts, t.deal_history, rules)
    path = new_version(root)
    write_parquet_table(facts.select(*FACT_COLUMNS), path)
    return path


def read_deal_facts(spark: SparkSession, root: str) -> DataFrame | None:
    """The current fact table: the newest completed version under ``root``."""
    path = latest_version(spark, root)
    return spark.read.schema(FACT_SCHEMA).parquet(path) if path else None


def deal_facts_etl_job(spark, tables_dir):
    """Run the extract job and return the table it wrote; with no qualifying
    deal nothing is written and the (empty) fact plan is returned."""
    written = run_deal_facts(spark, tables_dir, output_dir(spark, "deal_facts"))
    if written is not None:
        return spark.read.schema(FACT_SCHEMA).parquet(written)
    return deal_facts(*(getattr(_tables(spark, tables_dir), n)
                        for n in ("deals", "pipelines", "owners", "contacts", "deal_history")))


def export_deal_facts_csv(facts: DataFrame, path: str) -> None:
    """The ``;`` export the reports read: 32 columns in fact order."""
    write_semicolon_csv(facts, path, FACT_COLUMNS)


def read_deal_facts_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_semicolon_csv(spark, path, FACT_SCHEMA)


def deal_facts_csv_export_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    path = new_version(output_dir(spark, "hubspot_export_raw"))
    export_deal_facts_csv(deal_facts(t.deals, t.pipelines, t.owners, t.contacts, t.deal_history), path)
    back = read_deal_facts_csv(spark, path)
    return back.select("deal_id", "dealname", "createdate", "status_bucket", "declarabel_status",
                       "days_to_declarable")
