"""Insurer report: revenue, volume, status mix, dropout rate and speed per
insurer over a creation-date range, by approval date (policy C).

Each invoiced row is classified once (``policy_c``). The report's default
insurer selection is the most frequent canonical insurers over all rows; the
selection is applied as a semi-join against that short list.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.config import DEFAULT_RULES, Rules
from dealflow.functions.timestamps import parse_crm_timestamp
from dealflow.operators.billing import DROPOUT_C, FULL_C, clean_insurer, with_policy_c
from dealflow.operators.dedupe import first_landed
from dealflow.operators.ranking import number_within, top_k
from dealflow.operators.stats import box_stats
from dealflow.session import broadcast_if_small, use_utc
from dealflow.sources.crm import prop
from dealflow.sources.tables import Tables

DEFAULT_START = date(2025, 3, 1)
DEFAULT_END = date(2026, 1, 31)


def clean_insurers(invoiced: DataFrame) -> DataFrame:
    return invoiced.select("deal_id", "verzekeraar", clean_insurer(F.col("verzekeraar")).alias("insurer"))


def deal_created(deals: DataFrame) -> DataFrame:
    """Creation time of each deal's first landed row (any creation date)."""
    rows = deals.select("deal_id", "page_id", "page_pos", parse_crm_timestamp(prop("createdate")).alias("created"))
    return first_landed(rows, "deal_id").select("deal_id", "created")


def policy_c(invoiced: DataFrame, deals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    out = with_policy_c(invoiced, deal_created(deals), rules)
    return out.select("deal_id", "insurer", "created", "approval", "status", "is_billable", "value",
                      "days_to_approval", "age")


def default_insurers(invoiced: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent canonical insurers over all invoiced rows."""
    counts = clean_insurers(invoiced).groupBy("insurer").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("insurer").asc()], k).select("rank", "insurer", "n")


def selection(classified: DataFrame, insurers: DataFrame | Sequence[str], start: date = DEFAULT_START,
              end: date = DEFAULT_END, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Billable rows created in [start, end] (calendar dates) of the chosen insurers,
    given by canonical name or as a table with an ``insurer`` column."""
    day = F.to_date("created")
    rows = classified.filter(F.col("is_billable") & (day >= F.lit(start)) & (day <= F.lit(end)))
    if not isinstance(insurers, DataFrame):
        return rows.filter(F.col("insurer").isin(*insurers))
    chosen = broadcast_if_small(insurers.select("insurer").distinct(), rules.broadcast_max_rows)
    return rows.join(chosen, "insurer", "left_semi")


def insurer_kpis(selected: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return selected.agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("revenue"),
        n.alias("n"),
        F.avg("days_to_approval").alias("mean_days"),
        F.coalesce(F.count_if(F.col("status") == DROPOUT_C) * 100.0 / F.when(n > 0, n), F.lit(0.0)).alias("dropout_pct"))


def supported_insurers(selected: DataFrame, min_n: int = 5) -> DataFrame:
    """Selected rows of insurers with at least ``min_n`` of them."""
    big = selected.groupBy("insurer").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_n)
    return (selected.join(big.select("insurer"), "insurer", "left_semi")
            .select("deal_id", "insurer", "created", "approval", "status", "value", "days_to_approval"))


def insurer_status_mix(supported: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return supported.groupBy("insurer").agg(
        (F.count_if(F.col("status") == FULL_C) / n).alias("volledig"),
        (F.count_if(F.col("status") == DROPOUT_C) / n).alias("deel_dropout"))


def dropout_ranking(supported: DataFrame, k: int = 20) -> DataFrame:
    """Insurers by dropout percentage; no rows when no supported case is a dropout."""
    mix = insurer_status_mix(supported).withColumn("dropout_pct", F.col("deel_dropout") * 100.0)
    any_dropout = supported.filter(F.col("status") == DROPOUT_C).select("insurer").limit(1)
    gated = mix.filter(any_dropout.select(F.count(F.lit(1)) > 0).scalar())
    return top_k(gated, [F.col("dropout_pct").desc(), F.col("insurer").asc()], k).select(
        "rank", "insurer", "dropout_pct")


def slowest_insurers(supported: DataFrame, k: int = 20) -> DataFrame:
    means = (supported.groupBy("insurer").agg(F.avg("days_to_approval").alias("mean_days"))
             .filter(F.col("mean_days").isNotNull()))
    return top_k(means, [F.col("mean_days").desc(), F.col("insurer").asc()], k).select("rank", "insurer", "mean_days")


def insurer_box_stats(supported: DataFrame) -> DataFrame:
    rows = supported.filter(F.col("days_to_approval").isNotNull())
    return box_stats(rows, ["insurer"], "days_to_approval")


def insurer_volume(selected: DataFrame, k: int = 15) -> DataFrame:
    counts = selected.groupBy("insurer").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("insurer").asc()], k).select("rank", "insurer", "n")


def insurer_revenue(selected: DataFrame, k: int = 15) -> DataFrame:
    sums = selected.groupBy("insurer").agg(F.sum("value").alias("revenue"))
    return top_k(sums, [F.col("revenue").desc(), F.col("insurer").asc()], k).select("rank", "insurer", "revenue")


def billable_detail(selected: DataFrame) -> DataFrame:
    """All selected billable cases, newest first, numbered from 1.

    A deal can be invoiced more than once; such rows tie on creation time and
    id, and are further ordered by insurer, status and approval date so the
    numbering is the same on every run.
    """
    rows = selected.select("deal_id", "insurer", "status", "value", "created", "approval")
    numbered = number_within(rows.withColumn("_all", F.lit(0)), ["_all"],
                             [F.col("created").desc_nulls_last(), F.col("deal_id").asc(),
                              F.col("insurer").asc(), F.col("status").asc(), F.col("approval").asc_nulls_first()])
    return numbered.select("position", "deal_id", "insurer", "status", "value", "created", "approval")


# ---- jobs over a folder of landed tables ------------------------------------------------

def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def _selected(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return selection(policy_c(t.invoiced_deals, t.deals), default_insurers(t.invoiced_deals))


def clean_insurers_job(spark, tables_dir):
    return clean_insurers(_tables(spark, tables_dir).invoiced_deals)


def policy_c_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return policy_c(t.invoiced_deals, t.deals)


def default_insurers_job(spark, tables_dir):
    return default_insurers(_tables(spark, tables_dir).invoiced_deals)


def insurer_kpis_job(spark, tables_dir):
    return insurer_kpis(_selected(spark, tables_dir))


def supported_insurers_job(spark, tables_dir):
    return supported_insurers(_selected(spark, tables_dir))


def insurer_status_mix_job(spark, tables_dir):
    return insurer_status_mix(supported_insurers(_selected(spark, tables_dir)))


def dropout_ranking_job(spark, tables_dir):
    return dropout_ranking(supported_insurers(_selected(spark, tables_dir)))


def slowest_insurers_job(spark, tables_dir):
    return slowest_insurers(supported_insurers(_selected(spark, tables_dir)))


def insurer_box_stats_job(spark, tables_dir):
    return insurer_box_stats(supported_insurers(_selected(spark, tables_dir)))


def insurer_volume_job(spark, tables_dir):
    return insurer_volume(_selected(spark, tables_dir))


def insurer_revenue_job(spark, tables_dir):
    return insurer_revenue(_selected(spark, tables_dir))


def billable_detail_job(spark, tables_dir):
    return billable_detail(_selected(spark, tables_dir))
