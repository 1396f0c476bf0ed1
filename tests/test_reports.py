"""Whole reports and the queries without reference SQL.

* every section of a whole report equals the stand-alone query of that name;
* the wide phase profile is the long profile turned around;
* distributed numbering and top-k equal a brute-force ranking, also for a group
  holding a third of all rows, with ties and a null group.
"""

from __future__ import annotations

import json
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dealflow.operators.ranking import number_within, top_k
from dealflow.plans import coaches, insurers, lead_times, reports, territories

MODULES = (coaches, lead_times, insurers, territories)


def _job(name):
    attr = {"policy_c_billing": "policy_c_job"}.get(name, f"{name}_job")
    for m in MODULES:
        if hasattr(m, attr):
            return getattr(m, attr)
    return None


def _canon(text: str) -> str:
    return json.dumps(json.loads(text), sort_keys=True)


@pytest.mark.parametrize("report", ["coach_report", "lead_time_report", "insurer_report", "territory_report"])
def test_report_sections_equal_their_queries(spark, data_root, report):
    tables_dir = os.path.join(data_root, "sf0.001")
    long_form = getattr(reports, f"{report}_job")(spark, tables_dir).collect()
    sections: dict[str, list[str]] = {}
    for r in long_form:
        sections.setdefault(r["section"], []).append(_canon(r["row"]))
    checked = 0
    for name, rows in sections.items():
        job = _job(name)
        if job is None:
            continue
        df = job(spark, tables_dir)
        want = [_canon(r[0]) for r in df.select(F.to_json(F.struct(*df.columns))).collect()]
        assert sorted(rows) == sorted(want), name
        checked += 1
    assert checked >= 5


def test_wide_profile_is_the_long_profile_turned(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    wide = coaches.phase_profile_wide_job(spark, tables_dir).toPandas()
    long = coaches.phase_profile_job(spark, tables_dir).toPandas()
    metric_of = {0: "n", 1: "pct", 2: "mean_days"}
    assert len(wide) == 3 * long["scope"].nunique()
    for _, row in wide.iterrows():
        part = long[long["scope"] == row["scope"]]
        for _, p in part.iterrows():
            got, want = row[p["phase"]], p[metric_of[row["metric_order"]]]
            assert (pd.isna(got) and pd.isna(want)) or got == want


def _ranked_rows(seed: int = 7):
    """Made-up rows: group 'hot' holds a third of all rows, values repeat, one group is null."""
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"g{i % 40}")
        rows.append((g, rnd.randint(0, 50), f"id{i:05d}"))
    return rows


def test_number_within_matches_brute_force(spark):
    rows = _ranked_rows()
    df = spark.createDataFrame(rows, "grp string, v int, id string")
    got = {(r["grp"], r["id"]): r["position"] for r in
           number_within(df, ["grp"], [F.col("v").desc(), F.col("id").asc()]).collect()}
    want = {}
    by_group: dict = {}
    for g, v, i in rows:
        by_group.setdefault(g, []).append((-v, i))
    for g, items in by_group.items():
        for pos, (_, i) in enumerate(sorted(items), start=1):
            want[(g, i)] = pos
    assert got == want


def test_top_k_matches_brute_force(spark):
    rows = _ranked_rows(11)
    df = spark.createDataFrame(rows, "grp string, v int, id string")
    got = [(r["rank"], r["id"]) for r in
           top_k(df, [F.col("v").desc(), F.col("id").asc()], 15).orderBy("rank").collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[2]))[:15]
    assert got == [(k + 1, r[2]) for k, r in enumerate(want)]
    per_group = top_k(df, [F.col("v").desc(), F.col("id").asc()], 3, group=["grp"]).collect()
    assert len(per_group) == sum(min(3, sum(1 for r in rows if r[0] == g)) for g in {r[0] for r in rows})


def test_display_profile_is_the_wide_profile_formatted(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    wide = coaches.phase_profile_wide_job(spark, tables_dir).toPandas()
    shown = coaches.phase_profile_display_job(spark, tables_dir).toPandas()

    def rule(v):
        if v is None or v != v:
            return "-"
        s = f"{float(v):.1f}"
        return s[:-2] if s.endswith(".0") else s

    key = ["scope", "metric_order"]
    wide = wide.sort_values(key).reset_index(drop=True)
    shown = shown.sort_values(key).reset_index(drop=True)
    for col in wide.columns:
        if col in ("scope", "metric", "metric_order"):
            continue
        assert list(shown[col]) == [rule(v) for v in wide[col]], col


def test_chart_labels_follow_python_formatting(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")

    def one(v):
        s = f"{float(v):.1f}"
        return s[:-2] if s.endswith(".0") else s

    for r in coaches.phase_distribution_labels_job(spark, tables_dir).collect():
        pct = r["pct"] if r["pct"] is not None else 0.0
        assert r["label"] == f"{int(r['n'])} ({pct:.1f}%)"
    for r in coaches.coach_revenue_labels_job(spark, tables_dir).collect():
        euros = int(round(r["amount"]))
        assert r["label"] == f"{one(r['n'])} | {one(r['pct'])}%\n€{euros}"
    for r in lead_times.top_insurer_share_labels_job(spark, tables_dir).collect():
        assert r["label"] == f"{r['n']} ({r['pct']}%)"


def test_number_within_has_no_gaps_over_many_partitions(spark):
    rows = spark.range(150_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 50)).alias("grp"),
        (F.xxhash64("id") % 1000).alias("v"), "id", F.repeat(F.col("id").cast("string"), 3).alias("other"))
    got = number_within(rows, ["grp"], [F.col("v").desc(), F.col("id").asc()])
    bad = got.groupBy("grp").agg(F.count_distinct("position").alias("d"), F.min("position").alias("low"),
                                 F.max("position").alias("high"), F.count(F.lit(1)).alias("n")).filter("d <> n or low <> 1 or high <> n")
    assert bad.count() == 0


def test_means_and_shares_keep_exact_ties(spark):
    days = [41.3] * 11 + [41.4] * 11  # 909.7 days over 22 cases
    rows = spark.createDataFrame([("X", "Volledig", d) for d in days], "coach string, billing_type string, days_to_revenue double")
    assert {r.mean_days for r in coaches.coach_time_to_revenue(rows).collect()} == {41.4}
    revenue = spark.createDataFrame([("X", "Volledig", 23, 1, 23), ("X", "Dropout", 57, 1, 57)],
                                    "coach string, billing_type string, n long, tariff int, amount long")
    mix = coaches.coach_revenue_mix(revenue, coaches.revenue_benchmark(revenue)).collect()
    assert {r.pct for r in mix if r.billing_type == "Volledig"} == {28.8}


def test_profile_without_workload_still_lists_the_organisation(spark):
    none = spark.createDataFrame([], "coach string, phase string, days_in_phase long")
    count = spark.createDataFrame([(1,)], "coach_count long")
    profile = coaches.phase_profile(none, count).collect()
    assert [(r.scope, r.n) for r in profile] == [(coaches.ORGANISATION, None)] * 11


def test_coach_plans_read_deals_once_and_no_contacts(spark, data_root):
    plan = coaches.coach_revenue_job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [deal_id") == 1 and "Relation [contact_id" not in plan


def test_lead_time_report_scans_the_sheet_once(spark, data_root):
    """All sections come from the stored milestones and the counted days."""
    from dealflow.sources.tables import Tables

    invoiced = Tables(spark, os.path.join(data_root, "sf0.001")).invoiced_deals
    for name, section in reports.lead_time_tables(invoiced).items():
        plan = section._jdf.queryExecution().optimizedPlan().toString()
        assert "parquet" not in plan.lower(), name


def test_leads_of_both_end_dates_count(spark):
    from datetime import date, datetime

    from dealflow.plans.territories import leads_per_pc4

    times = [datetime(2025, 5, 31, 23, 59), datetime(2025, 6, 1), datetime(2025, 6, 30, 23, 59), datetime(2025, 7, 1)]
    facts = spark.createDataFrame([(t, "1234 AB", "actief") for t in times], "createdate timestamp, postcode string, status_bucket string")
    assert [r.leads for r in leads_per_pc4(facts, date(2025, 6, 1), date(2025, 6, 30)).collect()] == [2]
    assert [r.leads for r in leads_per_pc4(facts).collect()] == [4]
