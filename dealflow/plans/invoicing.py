"""What happens to a case between guidance and payment: when it was billable, how long
it waits for approval, and which approved cases are to be invoiced now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.config import DEFAULT_RULES, UNKNOWN, Rules
from dealflow.functions.timestamps import floor_days, parse_sheet_date
from dealflow.operators.billing import policy_a_type, record_valid, with_case_status
from dealflow.operators.dedupe import first_landed
from dealflow.operators.ranking import number_within
from dealflow.plans.etl import extracted_deals
from dealflow.session import output_dir, use_utc
from dealflow.sources.crm import prop, property_history
from dealflow.sources.export import new_version, write_parquet_table
from dealflow.sources.tables import Tables


def approval_time_curve(invoiced: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per insurer and number of days after which cases were approved: the share of its
    cases still waiting then (Kaplan-Meier), lost cases without approval left out.

    Cases that still wait count until today, so long waits are not hidden. After the
    first aggregate one row per insurer and day is left.
    """
    now = F.lit(rules.as_of)
    cases = with_case_status(invoiced, rules).withColumn("intake", parse_sheet_date("intake_datum")).filter(F.col("intake") < now)
    done = F.coalesce(F.col("approval") < now, F.lit(False))
    lost = F.lower(F.coalesce("status_bucket", F.lit(""))).contains("verloren")
    days = floor_days(F.when(done, F.col("approval")).otherwise(now), F.col("intake"))
    per_day = (cases.filter(done | ~lost).select("insurer", days.alias("days"), done.alias("done")).filter("days >= 0")
               .groupBy("insurer", "days").agg(F.count(F.lit(1)).alias("cases"), F.count_if("done").alias("approved")))
    later = Window.partitionBy("insurer").orderBy(F.col("days").desc())
    earlier = Window.partitionBy("insurer").orderBy("days")
    at_risk = per_day.withColumn("at_risk", F.sum("cases").over(later)).filter("approved > 0")
    share = F.product(1 - F.col("approved") / F.col("at_risk")).over(earlier)
    return at_risk.select("insurer", "days", "at_risk", "approved", share.alias("waiting_share"))


def _neighbour(rows: DataFrame, column: str, name: str, offset: int) -> DataFrame:
    """``column`` of the deal's row ``offset`` places on, as ``name``. A join on deal and place
    spreads a deal with very many changes over all tasks, which a window can't."""
    other = rows.select("deal_id", (F.col("place") - offset).alias("place"), F.col(column).alias(name))
    return rows.join(other, ["deal_id", "place"], "left")


def billing_timeline(deals: DataFrame, history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """When each extracted deal was billable, and as what type, from the recorded changes of
    its amount of guidance; upgrades and withdrawals start a new period."""
    by_time = [F.col("changed_ts")]
    changes = (property_history(history).filter(F.col("changed_ts") < F.lit(rules.as_of))
               .groupBy("deal_id", "changed_ts").agg(F.max("value").alias("hoeveelheid_begeleiding")))
    kinds = (extracted_deals(deals, rules).drop("hoeveelheid_begeleiding").join(changes, "deal_id")
             .select("deal_id", "changed_ts", policy_a_type(rules).alias("billing_type")))
    kinds = _neighbour(number_within(kinds, ["deal_id"], by_time, "place"), "billing_type", "before", -1)
    turns = kinds.filter(~F.col("billing_type").eqNullSafe(F.col("before"))).select("deal_id", "changed_ts", "billing_type")
    turns = _neighbour(number_within(turns, ["deal_id"], by_time, "place"), "changed_ts", "until_ts", 1)
    periods = number_within(turns.filter("billing_type is not null").drop("place"), ["deal_id"], by_time, "period")
    return periods.select("deal_id", F.col("period").cast("int").alias("period"), "billing_type", F.col("changed_ts").alias("from_ts"), "until_ts")


def invoice_run(invoiced: DataFrame, deals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every approved case without an invoice, once, with the reasons to hold it back.

    Repeated rows of a case never raise its amount: rows that disagree on the insurer
    or the amount leave it null and hold the case.
    """
    approved = F.col("approval") < F.lit(rules.as_of)

    def agreed(c: str):
        return F.when(F.min(F.when(approved, F.col(c))) == F.max(F.when(approved, F.col(c))), F.min(F.when(approved, F.col(c)))).alias(c)

    cases = (with_case_status(invoiced, rules).groupBy("deal_id")
             .agg(F.min(F.when(approved, F.col("approval"))).alias("first_approval"), agreed("insurer"), agreed("value"),
                  F.count(parse_sheet_date("factuurdatum")).alias("invoices"))
             .filter("first_approval is not null and invoices = 0"))
    fields = ("geboortedatum_bekend", "patient_id", "verzekeraar")
    records = first_landed(deals.select("deal_id", "page_id", "page_pos", *(prop(f).alias(f) for f in fields)), "deal_id")
    records = records.select("deal_id", record_valid(rules).alias("valid"))
    reasons = (("insurer_unknown", F.lower("insurer") == UNKNOWN.lower()), ("rows_differ", F.col("insurer").isNull() | F.col("value").isNull()),
               ("record_invalid", ~F.coalesce("valid", F.lit(False))))
    return cases.join(records, "deal_id", "left").select(
        "deal_id", "insurer", F.col("first_approval").alias("approval"), F.col("value").alias("amount"),
        floor_days(F.lit(rules.as_of), F.col("first_approval")).alias("waiting_days"),
        F.array_compact(F.array(*(F.when(fails, F.lit(name)) for name, fails in reasons))).alias("held_for"))


def write_invoice_run(cases: DataFrame, folder: str) -> None:
    """The run in three tables under the new folder: cases to invoice (a folder per
    insurer), each insurer's total, and held cases with their reasons."""
    ready = cases.filter(F.size("held_for") == 0)
    ready.drop("held_for").withColumn("folder", F.col("insurer")).write.mode("errorifexists").partitionBy("folder").parquet(f"{folder}/to_invoice")
    write_parquet_table(ready.groupBy("insurer").agg(F.count(F.lit(1)).alias("cases"), F.sum("amount").alias("amount")), f"{folder}/totals")
    write_parquet_table(cases.filter(F.size("held_for") > 0), f"{folder}/held")


# ---- jobs over a folder of landed tables ------------------------------------------------

def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def approval_time_curve_job(spark, tables_dir):
    return approval_time_curve(_tables(spark, tables_dir).invoiced_deals)


def billing_timeline_job(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return billing_timeline(t.deals, t.deal_history)


def invoice_run_job(spark, tables_dir):
    """Write this run's tables and return all its cases."""
    t = _tables(spark, tables_dir)
    folder = new_version(output_dir(spark, "invoice_run"))
    write_parquet_table(invoice_run(t.invoiced_deals, t.deals), f"{folder}/cases")
    cases = spark.read.parquet(f"{folder}/cases")
    write_invoice_run(cases, folder)
    return cases
