"""Demand, growth, revenue and coach coverage per postcode region."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.config import DEFAULT_RULES, Rules
from dealflow.functions.text import is_blank
from dealflow.operators.billing import policy_a_value
from dealflow.plans.etl import deal_facts_from
from dealflow.plans.territories import pc4
from dealflow.session import use_utc
from dealflow.sources.tables import Tables

NO_REGION = "onbekend"
COACH_COLUMNS = ("coach", "bonus_coach", "resterende_coach", "overnemende_coach")


def regional_analysis(facts: DataFrame, areas: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per region, the first two digits of a postcode, with a deal or an area.

    Deals are counted per four-digit postcode first, so at most ten thousand rows meet
    the areas. Deals without a postcode form a region of their own.
    """
    def ago(days: int):
        return F.lit(rules.as_of - timedelta(days=days))

    created, code = F.col("createdate"), F.col("pc4")
    region = F.coalesce(F.substring(code, 1, 2), F.lit(NO_REGION)).alias("region")
    per_code = facts.groupBy(pc4(F.col("postcode")).alias("pc4")).agg(
        F.count(F.lit(1)).alias("deals"), F.count_if(F.col("status_bucket") == "actief").alias("active"),
        F.sum(policy_a_value(F.col("declarabel_type"), rules)).alias("revenue"), F.count_if(created >= ago(90)).alias("recent"),
        F.count_if((created < ago(90)) & (created >= ago(180))).alias("previous"))
    areas = areas.withColumn("pc4", pc4(F.col("postcodevlak"))).filter("pc4 is not null")
    named = F.lit(False)
    for c in COACH_COLUMNS:
        named = named | ~is_blank(c)
    covered = areas.filter(named).select("pc4", F.lit(True).alias("covered")).distinct()
    demand = per_code.join(covered, "pc4", "left").groupBy(region).agg(
        *(F.sum(c).alias(c) for c in ("deals", "active", "revenue", "recent", "previous")),
        F.sum(F.when(F.col("covered").isNull(), F.col("deals")).otherwise(0)).alias("uncovered"))
    coaches = areas.groupBy(region).agg(F.count_distinct(F.when(~is_blank("coach"), F.col("coach"))).alias("coaches"))
    return demand.join(coaches, "region", "full").fillna(0).select(
        "region", "deals", "active", "revenue", "recent", "previous", "uncovered", "coaches")


def regional_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return regional_analysis(deal_facts_from(t), t.postcode_areas)
