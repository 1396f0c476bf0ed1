"""Checks of the landed tables: broken references, unreadable times, impossible orders.

A check is a pair of columns per row: whether it applies and whether it fails. Rows are
summed per deal before any of them meets another table, so a deal with very many rows
costs no more than others there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.config import DEFAULT_RULES, Rules
from dealflow.functions.text import is_blank
from dealflow.functions.timestamps import parse_crm_timestamp, parse_sheet_date
from dealflow.session import broadcast_if_small, materialize, output_dir, use_utc
from dealflow.sources.crm import ENTERED_PREFIX, EXITED_PREFIX, prop, stage_dimension, stage_prop
from dealflow.sources.export import new_version, write_parquet_table
from dealflow.sources.tables import Tables

CHECKS = {
    "deals": ("created", "relanded", "stage", "owner", "contact", "order"),
    "deal_history": ("deal", "time"),
    "invoiced_deals": ("deal", "order"),
}


def _known(rows: DataFrame, key: str, ids: DataFrame, rules: Rules) -> DataFrame:
    """``known_<key>``: whether the value is one of ``ids``; blank values meet no one task."""
    name = f"known_{key}"
    ids = broadcast_if_small(ids.toDF("_id").filter("_id is not null").distinct(), rules.broadcast_max_rows).withColumn(name, F.lit(True))
    spread = F.when(is_blank(key), F.concat(F.lit("\u0000"), F.rand(0).cast("string"))).otherwise(F.col(key))
    return rows.withColumn("_id", spread).join(ids, "_id", "left").drop("_id").withColumn(name, F.coalesce(name, F.lit(False)))


def _per_deal(rows: DataFrame, table: str, checks: dict[str, tuple[Column, Column]]) -> DataFrame:
    """(table_name, check_name, deal_id, checked, failed): numbers of rows."""
    sums = [F.struct(F.lit(name).alias("check_name"), F.count_if(applies).alias("checked"), F.count_if(applies & fails).alias("failed"))
            for name, (applies, fails) in checks.items()]
    return (rows.groupBy("deal_id").agg(F.array(*sums).alias("checks"))
            .select(F.lit(table).alias("table_name"), "deal_id", F.explode("checks").alias("c")).select("table_name", "c.check_name", "deal_id", "c.checked", "c.failed"))


def checked_deals(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How many rows of each deal every check of every table applies to and fails for."""
    every = F.lit(True)
    keys = {"stage": "dealstage", "owner": "hubspot_owner_id", "contact": "record_id_contactpersoon"}
    entered, exited = (parse_crm_timestamp(stage_prop(p)) for p in (ENTERED_PREFIX, EXITED_PREFIX))
    deals = t.deals.select(
        "deal_id", F.struct("page_id", "page_pos").alias("place"), parse_crm_timestamp(prop("createdate")).isNull().alias("no_time"),
        (exited < entered).alias("early_exit"), *(prop(p).alias(k) for k, p in keys.items()))
    firsts = deals.groupBy("deal_id").agg(F.min("place").alias("first"))
    for key, ids in (("stage", stage_dimension(t.pipelines).select("stage_id")), ("owner", t.owners.select("owner_id")), ("contact", t.contacts.select("contact_id"))):
        deals = _known(deals, key, ids, rules)
    references = {k: (~is_blank(k), ~F.col(f"known_{k}")) for k in keys}
    of_deals = _per_deal(deals.join(firsts, "deal_id"), "deals", {
        "created": (every, F.col("no_time")), "relanded": (every, F.col("place") > F.col("first")), **references,
        "order": (F.col("early_exit").isNotNull(), F.col("early_exit"))})
    of_history = _per_deal(t.deal_history, "deal_history", {"deal": (every, F.lit(False)), "time": (every, parse_crm_timestamp("changed_at").isNull())})
    early = parse_sheet_date("mag_gedeclareerd_worden_datum") < parse_sheet_date("intake_datum")
    of_invoiced = _per_deal(t.invoiced_deals, "invoiced_deals", {"deal": (every, F.lit(False)), "order": (early.isNotNull(), early)})
    referring = of_history.unionByName(of_invoiced).join(firsts.select("deal_id", F.lit(True).alias("landed")), "deal_id", "left")
    orphan = (F.col("check_name") == "deal") & F.col("landed").isNull()
    return of_deals.unionByName(referring.withColumn("failed", F.when(orphan, F.col("checked")).otherwise(F.col("failed"))).drop("landed"))


def extract_quality_report(per_deal: DataFrame) -> DataFrame:
    """Rows checked and failed per table and check, also where nothing is checked."""
    names = [F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name")) for table, checks in CHECKS.items() for check in checks]
    spine = per_deal.sparkSession.range(1).select(F.explode(F.array(*names)).alias("c")).select("c.*")
    sums = per_deal.groupBy("table_name", "check_name").agg(F.sum("checked").alias("checked"), F.sum("failed").alias("failed"))
    return spine.join(sums, ["table_name", "check_name"], "left").fillna(0, ["checked", "failed"])


def extract_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the list of failing rows (table, check, deal and how many of its rows), return the totals."""
    use_utc(spark)
    per_deal = materialize(checked_deals(Tables(spark, tables_dir)))
    failing = per_deal.filter("failed > 0").select("table_name", "check_name", "deal_id", "failed")
    write_parquet_table(failing, new_version(output_dir(spark, "failing_rows")))
    return extract_quality_report(per_deal)
