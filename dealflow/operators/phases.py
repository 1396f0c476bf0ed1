"""Report view of fact rows: active flag, funnel phase and idle days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.config import DEFAULT_RULES, LOST_PHASE, OTHER_PHASE, UNKNOWN, Rules
from dealflow.functions.text import norm
from dealflow.functions.timestamps import floor_days, midnight


def phase_of_stage(rules: Rules = DEFAULT_RULES):
    """Literal map expressions stage id -> phase name and stage id -> order."""
    names, orders = [], []
    for i, (phase, stage_ids) in enumerate(rules.phases):
        for s in stage_ids:
            names += [F.lit(s), F.lit(phase)]
            orders += [F.lit(s), F.lit(i)]
    return F.create_map(*names), F.create_map(*orders)


def with_phase(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds ``coach``, ``is_active``, ``phase``, ``phase_order``, ``days_in_phase``."""
    names, _ = phase_of_stage(rules)
    stage = F.col("dealstage")
    active = (F.coalesce(F.col("status_bucket") == "actief", F.lit(False))
              & ~F.coalesce(stage.isin(*rules.terminal_stages), F.lit(False)))
    mapped = F.try_element_at(names, stage)
    closed_lost = (F.coalesce(F.col("status_bucket") == "verloren", F.lit(False))
                   & (norm("dealstage_label") == rules.closed_label))
    phase = (F.when(mapped.isNotNull(), mapped)
             .when(closed_lost | ~F.col("is_active"), F.lit(LOST_PHASE))
             .otherwise(F.lit(OTHER_PHASE)))
    order_pairs = []
    for i, (p, _) in enumerate(rules.phases):
        order_pairs += [F.lit(p), F.lit(i)]
    order_map = F.create_map(*order_pairs)
    start = F.coalesce(midnight(F.col("date_entered_stage")), F.col("createdate"))
    return (facts.withColumn("coach", F.coalesce(F.col("coach_attribuut"), F.lit(UNKNOWN)))
            .withColumn("is_active", active)
            .withColumn("phase", phase)
            .withColumn("phase_order", F.try_element_at(order_map, F.col("phase")).cast("int"))
            .withColumn("days_in_phase", floor_days(F.lit(rules.as_of), start)))


def phase_moves(entered: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Moves between funnel phases, one row per move, from stage entry times.

    ``entered`` holds one row per deal and stage entry: ``deal_id``, ``stage``
    and its parsed entry time ``entered_at``. Stages outside the funnel and
    missing times are dropped. Within a deal, entries are taken in time order
    (ties by phase order, then stage id); a move is an entry whose phase differs
    from the previous entry's phase. A deal has at most one entry per stage, so
    each window partition is small whatever the key distribution.
    """
    names, orders = phase_of_stage(rules)
    steps = (entered
             .withColumn("to_phase", F.try_element_at(names, F.col("stage")))
             .withColumn("to_order", F.try_element_at(orders, F.col("stage")).cast("int"))
             .filter(F.col("to_phase").isNotNull() & F.col("entered_at").isNotNull()))
    w = Window.partitionBy("deal_id").orderBy("entered_at", "to_order", "stage")
    return (steps.withColumn("from_phase", F.lag("to_phase").over(w))
            .withColumn("from_order", F.lag("to_order").over(w))
            .filter(F.col("from_phase").isNotNull() & (F.col("from_phase") != F.col("to_phase")))
            .select("deal_id", "from_phase", "from_order", "to_phase", "to_order", "entered_at"))


def phase_flow(moves: DataFrame) -> DataFrame:
    """Moves per calendar month (of the entry into the new phase) and phase pair.

    ``forward`` tells whether the move goes further down the funnel.
    """
    return (moves.withColumn("month", F.trunc(F.to_date("entered_at"), "month"))
            .groupBy("month", "from_order", "from_phase", "to_order", "to_phase")
            .agg(F.count(F.lit(1)).alias("moves"))
            .withColumn("forward", F.col("to_order") > F.col("from_order"))
            .orderBy("month", "from_order", "to_order")
            .select("month", "from_phase", "to_phase", "forward", "moves"))
