"""Phase moves and the monthly flow against a brute-force walk over each deal."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime

from dealflow.config import DEFAULT_RULES
from dealflow.operators.phases import phase_flow, phase_moves

PHASE = {s: (i, p) for i, (p, stages) in enumerate(DEFAULT_RULES.phases) for s in stages}

# Made-up stage entries: a tie in time, a missing time, a stage outside the funnel,
# two stages of one phase in a row, and a move back up the funnel.
ENTRIES = [
    ("d1", "114855767", datetime(2025, 3, 1, 9)),
    ("d1", "15413222", datetime(2025, 3, 20)),
    ("d1", "15413223", datetime(2025, 4, 2)),
    ("d1", "999", datetime(2025, 4, 3)),
    ("d1", "15413632", datetime(2025, 4, 5)),
    ("d1", "25956255", datetime(2025, 4, 6)),
    ("d1", "15413222", None),
    ("d2", "15415582", datetime(2025, 3, 31, 23, 59)),
    ("d2", "15415584", datetime(2025, 3, 31, 23, 59)),
    ("d2", "15415583", datetime(2025, 4, 1)),
    ("d3", "15413223", datetime(2025, 5, 1)),
    ("d4", "15413226", datetime(2025, 6, 1)),
    ("d4", "15413222", datetime(2025, 6, 2)),
]


def brute_force_flow():
    counts = Counter()
    by_deal = {}
    for deal, stage, ts in ENTRIES:
        if stage in PHASE and ts is not None:
            by_deal.setdefault(deal, []).append((ts, PHASE[stage][0], stage))
    for steps in by_deal.values():
        steps.sort()
        for (_, a, _), (ts, b, _) in zip(steps, steps[1:]):
            if a != b:
                counts[(date(ts.year, ts.month, 1), a, b)] += 1
    names = [p for p, _ in DEFAULT_RULES.phases]
    return [(m, names[a], names[b], b > a, n) for (m, a, b), n in sorted(counts.items())]


def test_flow_matches_brute_force(spark):
    entered = spark.createDataFrame(ENTRIES, "deal_id string, stage string, entered_at timestamp")
    got = [tuple(r) for r in phase_flow(phase_moves(entered)).collect()]
    assert got == brute_force_flow()


def test_moves_skip_repeats_of_one_phase(spark):
    entered = spark.createDataFrame(ENTRIES, "deal_id string, stage string, entered_at timestamp")
    d1 = [(r["from_phase"], r["to_phase"]) for r in
          phase_moves(entered).filter("deal_id = 'd1'").orderBy("entered_at").collect()]
    assert d1 == [("Warme aanvraag", "Intake gepland"), ("Intake gepland", "In begeleiding"),
                  ("In begeleiding", "Geen interesse / Verloren")]


def test_flow_plan_shuffles_deals_once(spark, data_root):
    """The ordering window reuses the de-duplication's partitioning on deal_id."""
    from dealflow.plans.coaches import phase_flow_job

    df = phase_flow_job(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(deal_id") == 1
