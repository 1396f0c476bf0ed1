"""Enrichment of extracted deals: stage context, time in stage, first time the
amount of guidance was set.

Inputs are deals as returned by ``read_deals(..., keep=deal_property_columns())``:
one row per deal with its properties as text columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.config import DEFAULT_RULES, UNKNOWN, Rules
from dealflow.functions.labels import duration_label
from dealflow.functions.text import is_blank, norm, strip
from dealflow.functions.timestamps import parse_crm_timestamp, seconds_between
from dealflow.session import broadcast_if_small


def stage_context_sides(stages: DataFrame, callback: DataFrame, owners: DataFrame,
                        rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stage, call-back and owner sides that ``with_stage_context`` joins.

    ``stages`` is ``stage_dimension``, ``callback`` is ``callback_pipeline`` and
    ``owners`` is ``read_owners``; stages and owners are broadcast after a
    row-count check, the one-row call-back pipeline directly. A caller that
    enriches many batches against the same dimensions checks them once.
    """
    st = broadcast_if_small(stages.select(
        F.col("stage_id").alias("dealstage"),
        F.col("pipeline_id").alias("stage_pipeline_id"),
        F.col("pipeline_label"),
        F.col("stage_label").alias("dealstage_label"),
        F.col("probability").alias("stage_probability"),
    ), rules.broadcast_max_rows)
    # callback_pipeline is an aggregate without grouping: one row at most.
    cb = F.broadcast(callback)
    ow = broadcast_if_small(owners.select(
        F.col("owner_id").alias("hubspot_owner_id"), F.col("owner_name").alias("coach_naam")),
        rules.broadcast_max_rows)
    return st, cb, ow


def with_stage_context(deals: DataFrame, stages: DataFrame, callback: DataFrame,
                       owners: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stage label and probability, pipeline, call-back flag, owner, coach, bucket."""
    return join_stage_context(deals, stage_context_sides(stages, callback, owners, rules), rules)


def join_stage_context(deals: DataFrame, sides: tuple[DataFrame, DataFrame, DataFrame],
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``with_stage_context`` over sides already built by ``stage_context_sides``."""
    st, cb, ow = sides
    own_pipeline = F.col("pipeline")
    d = (deals.join(st, "dealstage", "left")
         .withColumn("pipeline_id", F.when(own_pipeline.isNotNull() & (own_pipeline != ""), own_pipeline)
                     .otherwise(F.col("stage_pipeline_id")))
         .drop("stage_pipeline_id")
         .join(cb, "pipeline_id", "left")
         .withColumn("is_callback", F.coalesce(F.col("is_callback"), F.lit(False)))
         .join(ow, "hubspot_owner_id", "left")
         .withColumn("coach_naam", F.coalesce(F.col("coach_naam"), F.lit(UNKNOWN))))
    broncoach = strip("broncoach_tekst")
    coach = F.when(F.col("is_callback") & broncoach.isNotNull() & (broncoach != ""), broncoach) \
        .otherwise(F.col("coach_naam"))
    lost = ((norm("dealstage_label") == rules.closed_label)
            | (F.col("is_callback") & F.col("dealstage").isin(*rules.callback_loss_stages))
            | F.coalesce(F.col("stage_probability") == 0.0, F.lit(False)))
    return (d.withColumn("coach_attribuut", coach)
            .withColumn("status_bucket", F.when(lost, "verloren").otherwise("actief")))


def with_time_in_stage(deals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Seconds in the current stage, its Dutch label, and stage entry/exit dates.

    With an entry time the duration runs to the exit time, else to ``as_of``.
    Without one, the reported duration is used, read as milliseconds above the
    configured threshold. Negative or unreadable durations are null.
    """
    entered = parse_crm_timestamp("stage_entered_raw")
    exited = parse_crm_timestamp("stage_exited_raw")
    reported = strip("stage_latest_raw").try_cast("double")
    reported = F.when(reported > F.lit(rules.latest_time_ms_threshold), reported / 1000.0).otherwise(reported)
    seconds = F.when(entered.isNotNull(),
                     seconds_between(F.coalesce(exited, F.lit(rules.as_of)), entered)).otherwise(reported)
    seconds = F.when(~F.isnan(seconds) & (seconds >= 0), seconds)
    return (deals.withColumn("seconds_in_stage", seconds)
            .withColumn("time_in_stage", duration_label(F.col("seconds_in_stage")))
            .withColumn("date_entered_stage", F.to_date(entered))
            .withColumn("date_exited_stage", F.to_date(exited)))


def first_guidance_times(history: DataFrame, prop_name: str = "hoeveelheid_begeleiding") -> DataFrame:
    """Earliest parsable time per deal at which the property got a non-blank value.

    Aggregates before any join; the partial aggregate collapses a deal with very
    many changes inside each task, so hot deals never reach one reducer whole.
    """
    return (history.filter((F.col("property") == F.lit(prop_name)) & ~is_blank("value"))
            .select("deal_id", parse_crm_timestamp(F.col("changed_at")).alias("changed_ts"))
            .filter(F.col("changed_ts").isNotNull())
            .groupBy("deal_id").agg(F.min("changed_ts").alias("first_set")))


def with_first_guidance_set(deals: DataFrame, history: DataFrame | None) -> DataFrame:
    """``first_set`` for deals whose current amount of guidance is filled in.

    Without a history, ``deals`` bring each deal's earliest time along.
    """
    if history is not None:
        deals = deals.join(first_guidance_times(history), "deal_id", "left")
    filled = ~is_blank("hoeveelheid_begeleiding")
    return deals.withColumn("first_set", F.when(filled, F.col("first_set")))
