"""The extract job: landed CRM tables to one typed, billing-classified fact row
per deal.

Plan shape: deals are filtered to the extraction window and reduced to their
first landed copy with the needed properties pulled out of the map (one shuffle
on ``deal_id``). Stages, the call-back pipeline and owners are fixed-size
dimensions, broadcast after a size check. The change history is aggregated to
one row per deal before it is joined (partial aggregation absorbs hot deals),
and contacts are reduced to their last landed copy before the join. Deals
without a usable contact id are spread over all partitions instead of meeting
in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.config import DEFAULT_RULES, Rules
from dealflow.functions.text import is_blank
from dealflow.functions.timestamps import parse_crm_timestamp
from dealflow.operators.billing import with_days_to_billable, with_policy_a
from dealflow.operators.enrich import (join_stage_context, stage_context_sides, with_first_guidance_set,
                                      with_time_in_stage)
from dealflow.sources.crm import (
    callback_pipeline, contact_dimension, deal_property_columns, read_deals, read_owners,
    stage_dimension,
)
from dealflow.sources.tables import Tables

FACT_COLUMNS = (
    "deal_id", "record_id_contactpersoon", "dealname", "createdate", "closedate", "dealstage",
    "dealstage_label", "pipeline_id", "pipeline_label", "coach_naam", "coach_attribuut",
    "broncoach_tekst", "status_bucket", "time_in_stage", "date_entered_stage", "date_exited_stage",
    "verzekeraar", "begeleiding", "vgz_voldoende", "dsw_sessie", "datum_ig", "patient_id",
    "type_begeleiding", "postcode", "aangebracht_door", "geslacht", "geboortedatum_bekend",
    "hoeveelheid_begeleiding_set_op", "declarabel_status", "declarabel_type", "declarabel_op",
    "days_to_declarable",
)


def extracted_deals(deals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First landed copy of each deal in the window, properties as columns."""
    return read_deals(deals, rules, keep=deal_property_columns(rules))


def join_contacts(deals: DataFrame, contacts: DataFrame) -> DataFrame:
    """Attach the contact's zip, referrer and gender by exact contact id.

    Blank contact ids can be a large share of deals; each gets a
    join key of its own that matches no contact, so they spread over all tasks.
    """
    cid = F.col("record_id_contactpersoon")
    usable = ~is_blank(cid)
    spread = F.concat(F.lit("\u0000"), "deal_id")
    left = deals.withColumn("_contact_key", F.when(usable, cid).otherwise(spread)) \
                .withColumn("_contact_usable", usable)
    right = contact_dimension(contacts).select(
        F.col("contact_id").alias("_contact_id"), F.col("zip").alias("postcode"), "aangebracht_door", "geslacht")
    cond = (F.col("_contact_key") == F.col("_contact_id")) & F.col("_contact_usable")
    return left.join(right, cond, "left").drop("_contact_key", "_contact_usable", "_contact_id")


def dimension_sides(pipelines: DataFrame, owners: DataFrame,
                    rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The size-checked stage, call-back and owner sides of the enrichment."""
    return stage_context_sides(stage_dimension(pipelines), callback_pipeline(pipelines, rules),
                               read_owners(owners), rules)


def enrich_deals(deals: DataFrame, pipelines: DataFrame, owners: DataFrame, contacts: DataFrame,
                 history: DataFrame | None, rules: Rules = DEFAULT_RULES,
                 sides: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    """All derivations of the extract job over already extracted deals.

    Without a ``history``, ``deals`` hold the time their guidance was first set.
    ``sides`` (from ``dimension_sides``) lets a caller that enriches many
    batches size-check the dimensions once.
    """
    if sides is None:
        sides = dimension_sides(pipelines, owners, rules)
    d = join_stage_context(deals, sides, rules)
    # Half of the rules come before the contacts' shuffle, half after it: the JVM only
    # compiles methods below 8,000 bytes, and Spark makes one for all steps between shuffles.
    d = with_time_in_stage(d, rules).withColumn("closedate", parse_crm_timestamp("closedate"))
    d = with_first_guidance_set(d, history).withColumn("datum_ig", parse_crm_timestamp("datum_ig"))
    d = join_contacts(d, contacts)
    d = with_policy_a(d, rules)
    d = with_days_to_billable(d, rules)
    return d.select(
        "deal_id", "record_id_contactpersoon", "dealname", "createdate", "closedate",
        "dealstage", "dealstage_label", "pipeline_id", "pipeline_label", "coach_naam",
        "coach_attribuut", "broncoach_tekst", "status_bucket", "time_in_stage",
        "date_entered_stage", "date_exited_stage", "verzekeraar",
        F.col("hoeveelheid_begeleiding").alias("begeleiding"),
        F.col("vgz_voldoende_begeleiding").alias("vgz_voldoende"),
        F.col("dsw_1e_sessie_is_geweest").alias("dsw_sessie"),
        "datum_ig", "patient_id", "type_begeleiding", "postcode", "aangebracht_door", "geslacht",
        "geboortedatum_bekend",
        F.date_trunc("second", F.col("first_set")).alias("hoeveelheid_begeleiding_set_op"),
        "declarabel_status", "declarabel_type", "declarabel_op",
        F.col("days_to_declarable").cast("double").alias("days_to_declarable"),
    )


def deal_facts(deals: DataFrame, pipelines: DataFrame, owners: DataFrame, contacts: DataFrame,
               history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The 32-column deal fact table as one lazy plan."""
    return enrich_deals(extracted_deals(deals, rules), pipelines, owners, contacts, history, rules)


def deal_facts_from(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return deal_facts(tables.deals, tables.pipelines, tables.owners, tables.contacts,
                      tables.deal_history, rules)
