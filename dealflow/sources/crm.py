"""Readers of landed CRM extracts: deals, contacts, owners, change history,
pipelines and the deal property catalogue.

Each function takes the landed table as a DataFrame and returns a clean,
typed DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.config import DEFAULT_RULES, Rules
from dealflow.functions.text import is_blank, null_if_empty, strip
from dealflow.functions.timestamps import parse_crm_timestamp
from dealflow.operators.dedupe import first_landed

# Deal properties the fact table reads.
DEAL_PROPERTIES = (
    "dealname", "dealstage", "hubspot_owner_id", "createdate", "closedate", "pipeline",
    "verzekeraar", "hoeveelheid_begeleiding", "record_id_contactpersoon",
    "vgz_voldoende_begeleiding", "dsw_1e_sessie_is_geweest", "datum_ig", "broncoach_tekst",
    "geboortedatum_bekend", "patient_id", "type_begeleiding",
)

# Prefixes of per-stage timing properties; the stage id is appended.
ENTERED_PREFIX = "hs_v2_date_entered_"
EXITED_PREFIX = "hs_v2_date_exited_"
LATEST_PREFIX = "hs_v2_latest_time_in_"


def prop(name: str | Column) -> Column:
    """A deal property by (possibly computed) name; null when absent.

    When a landed map repeats the key, the first value is returned.
    """
    key = F.lit(name) if isinstance(name, str) else name
    return F.try_element_at(F.col("properties"), key)


def stage_prop(prefix: str) -> Column:
    """The timing property of the deal's own current stage."""
    return prop(F.concat(F.lit(prefix), prop("dealstage")))


def deal_property_columns(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Typed-as-text columns the enrichment needs, pulled out of the map so the
    map itself never crosses a shuffle."""
    cols = [prop(p).alias(p) for p in DEAL_PROPERTIES if p != "createdate"]
    cols += [
        stage_prop(ENTERED_PREFIX).alias("stage_entered_raw"),
        stage_prop(EXITED_PREFIX).alias("stage_exited_raw"),
        stage_prop(LATEST_PREFIX).alias("stage_latest_raw"),
    ]
    cols += [prop(ENTERED_PREFIX + s).alias(f"inflow_entered_raw_{i}")
             for i, s in enumerate(rules.callback_inflow_stages)]
    return cols


def read_deals(deals: DataFrame, rules: Rules = DEFAULT_RULES,
               keep: Sequence[Column] | None = None) -> DataFrame:
    """Deals created in ``[since, as_of)``, the first landed copy of each winning.

    The window filter runs before the dedupe, so a copy whose original falls
    outside the window can still qualify. ``keep`` chooses the carried columns
    (default: the raw ``properties`` map).
    """
    carried = list(keep) if keep is not None else [F.col("properties")]
    created = parse_crm_timestamp(prop("createdate"))
    rows = (
        deals.filter(F.col("deal_id").isNotNull())
        .withColumn("createdate", created)
        .filter((F.col("createdate") >= F.lit(rules.since)) & (F.col("createdate") < F.lit(rules.as_of)))
        .select("deal_id", "createdate", "page_id", "page_pos", *carried)
    )
    return first_landed(rows, "deal_id").drop("page_id", "page_pos")


def is_time_property(name: Column) -> Column:
    return (name.isin("createdate", "closedate", "datum_ig")
            | name.startswith(ENTERED_PREFIX) | name.startswith(EXITED_PREFIX))


def first_entries(m: Column) -> Column:
    """The entries of a map, keeping only the first entry of a repeated key.

    Landed maps can repeat a key; a lookup (``prop``) returns the first value,
    so listing the entries follows the same rule.
    """
    entries = F.map_entries(m)
    firsts = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, F.lit(1), i), lambda x: x["key"] == e["key"]))
    # Most maps repeat no key; only those pay for the pairwise filter.
    return F.when(F.size(F.array_distinct(F.map_keys(m))) == F.size(m), entries).otherwise(firsts)


def deal_times(deals: DataFrame) -> DataFrame:
    """Every timestamp-like property of every landed deal row, parsed to UTC."""
    kv = (deals.select("deal_id", "page_id", "page_pos", F.explode(first_entries(F.col("properties"))).alias("e"))
          .select("deal_id", "page_id", "page_pos", F.col("e.key").alias("property"), F.col("e.value").alias("raw")))
    return (kv.filter(is_time_property(F.col("property")))
            .withColumn("ts", parse_crm_timestamp(F.col("raw"))))


def stage_entry_times(deals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each extracted deal's stage entry times: ``deal_id``, ``stage``, ``entered_at``.

    Only the entry-time properties leave the map, before the dedupe shuffle.
    """
    entered = F.filter(first_entries(F.col("properties")), lambda e: e["key"].startswith(ENTERED_PREFIX))
    rows = read_deals(deals, rules, keep=[entered.alias("entered")])
    key = F.col("e.key")
    return (rows.select("deal_id", F.explode("entered").alias("e"))
            .select("deal_id", key.substr(F.lit(len(ENTERED_PREFIX) + 1), F.length(key)).alias("stage"),
                    parse_crm_timestamp(F.col("e.value")).alias("entered_at")))


def contact_dimension(contacts: DataFrame) -> DataFrame:
    """Last landed copy of each contact with the three properties deals use."""
    used = F.struct(*(F.try_element_at("properties", F.lit(p)).alias(p) for p in ("aangebracht_door", "zip", "geslacht")))
    # Grouped by its key, the side is dropped from every join whose contact columns nobody reads.
    return (contacts.filter(F.col("contact_id").isNotNull()).groupBy("contact_id")
            .agg(F.max_by(used, F.struct("page_id", "page_pos")).alias("c")).select("contact_id", "c.*"))


def read_contacts(contacts: DataFrame, deals_read: DataFrame) -> DataFrame:
    """Contacts referenced by a non-blank contact id of an extracted deal."""
    ref = F.col("record_id_contactpersoon")
    if "record_id_contactpersoon" not in deals_read.columns:
        ref = F.try_element_at("properties", F.lit("record_id_contactpersoon"))
    wanted = (deals_read.select(ref.alias("contact_id"))
              .filter(~is_blank("contact_id")))
    return contact_dimension(contacts).join(wanted, "contact_id", "left_semi")


def read_owners(owners: DataFrame) -> DataFrame:
    """Owner id to ``first last`` display name; an empty name is null."""
    name = strip(F.concat_ws(" ", F.coalesce("first_name", F.lit("")), F.coalesce("last_name", F.lit(""))))
    return owners.select("owner_id", null_if_empty(name).alias("owner_name"))


def property_history(history: DataFrame, prop_name: str = "hoeveelheid_begeleiding") -> DataFrame:
    """Recorded changes of one deal property, with parsed change times."""
    return (history.filter(F.col("property") == F.lit(prop_name))
            .select("deal_id", "value", "changed_at",
                    parse_crm_timestamp(F.col("changed_at")).alias("changed_ts")))


def with_pipeline_position(pipelines: DataFrame) -> DataFrame:
    """Tag pipelines with their table position, which "last pipeline wins" rules
    refer to. Landed tables bring it along (file name and row number); rows from
    elsewhere are numbered in the order in which they come.
    """
    if "pipeline_pos" in pipelines.columns:
        return pipelines
    return pipelines.withColumn("pipeline_pos", F.monotonically_increasing_id())


def stage_entries(pipelines: DataFrame) -> DataFrame:
    """Every stage entry of every pipeline, with its position in table order."""
    p = with_pipeline_position(pipelines)
    return p.select(
        "pipeline_id", F.col("label").alias("pipeline_label_raw"), "pipeline_pos",
        F.posexplode("stages").alias("stage_pos", "stage"),
    )


def stage_dimension(pipelines: DataFrame) -> DataFrame:
    """One row per stage id: pipeline, stripped labels, numeric probability.

    A stage listed in several pipelines keeps its last occurrence.
    """
    e = stage_entries(pipelines).filter(F.col("stage.id").isNotNull())
    order = F.struct("pipeline_pos", "stage_pos")
    last = e.groupBy(F.col("stage.id").alias("stage_id")).agg(
        F.max_by(F.struct(
            F.col("pipeline_id"),
            strip("pipeline_label_raw").alias("pipeline_label"),
            strip(F.col("stage.label")).alias("stage_label"),
            strip(F.col("stage.probability")).try_cast("double").alias("probability"),
        ), order).alias("s"))
    return last.select("stage_id", "s.pipeline_id", "s.pipeline_label", "s.stage_label", "s.probability")


def callback_pipeline(pipelines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The call-back pipeline: the last one whose label mentions the token.

    Returns at most one row ``(pipeline_id, is_callback=true)``.
    """
    p = with_pipeline_position(pipelines)
    hit = p.filter(F.lower(F.col("label")).contains(rules.callback_label_token))
    return (hit.agg(F.max_by("pipeline_id", "pipeline_pos").alias("pipeline_id"))
            .filter(F.col("pipeline_id").isNotNull())
            .withColumn("is_callback", F.lit(True)))


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def stage_listing(pipelines: DataFrame) -> DataFrame:
    """Audit listing of all stage entries as stored; absent values are empty."""
    e = stage_entries(pipelines)
    return e.select(
        _text(F.col("pipeline_id")).alias("pipeline_id"),
        _text(F.col("pipeline_label_raw")).alias("pipeline_label"),
        _text(F.col("stage.id")).alias("stage_id"),
        _text(F.col("stage.label")).alias("stage_label"),
        _text(F.col("stage.display_order")).alias("display_order"),
        _text(F.col("stage.probability")).alias("probability"),
        "pipeline_pos", "stage_pos",
    )


BUSINESS_PROPERTIES = (
    "verzekeraar", "hoeveelheid_begeleiding", "vgz_voldoende_begeleiding",
    "dsw_1e_sessie_is_geweest", "broncoach_tekst",
)


def relevant_properties(catalog: DataFrame) -> DataFrame:
    """Property definitions for stage timing (``hs_v2_``) and billing fields."""
    name = F.col("name")
    return catalog.filter(name.startswith("hs_v2_") | name.isin(*BUSINESS_PROPERTIES)).select(
        "name", "label", "type",
        F.coalesce("field_type", F.lit("")).alias("fieldType"),
        F.coalesce("group_name", F.lit("")).alias("groupName"),
    )
