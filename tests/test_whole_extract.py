"""Jobs over all landed tables: quality checks, regions and the nightly run."""

import os

import pytest
from pyspark.sql import functions as F

from dealflow.plans import coaches, insurers, lead_times, nightly, territories
from dealflow.plans.etl import deal_facts_from
from dealflow.plans.quality import checked_deals, extract_quality_report
from dealflow.plans.regions import regional_analysis
from dealflow.plans.territories import pc4
from dealflow.sources.tables import SCHEMAS, Tables
from tests.builders import contacts_df, deals_df, history_df, invoiced_df, owners_df, pipelines_df


def test_quality_report_counts_failing_rows(spark):
    class Landed:
        pipelines, owners = pipelines_df(spark), owners_df(spark)
        contacts = contacts_df(spark, [("c1", {}, 0, 0)])
        deals = deals_df(spark, [
            ("1", {"createdate": "2025-01-01", "dealstage": "15413222", "hubspot_owner_id": "o1", "record_id_contactpersoon": "c1",
                   "hs_v2_date_entered_15413222": "2025-01-05", "hs_v2_date_exited_15413222": "2025-01-04"}, 0, 0),
            ("1", {"createdate": " nan", "dealstage": "999", "hubspot_owner_id": "o9", "record_id_contactpersoon": "c1 "}, 0, 1),
            ("2", {"createdate": "n.v.t.", "dealstage": " ", "record_id_contactpersoon": "None", "hs_v2_date_entered_ ": "2025-01-01"}, 1, 0)])
        deal_history = history_df(spark, [("1", "x", "v", "2025-01-01", None), ("1", "x", "v", " ", None), ("7", "x", "v", "junk", None), ("7", "x", "v", "junk", None)])
        invoiced_deals = invoiced_df(spark, [("1", "2025-01-02", "01-01-2025", *[None] * 7), ("8", "2025-01-02", "2025-01-02", *[None] * 7), ("8", *[None] * 9)])

    per_deal = checked_deals(Landed)
    got = {(r.table_name, r.check_name): (r.checked, r.failed) for r in extract_quality_report(per_deal).collect()}
    assert got == {
        ("deals", "created"): (3, 2), ("deals", "relanded"): (3, 1), ("deals", "stage"): (2, 1), ("deals", "owner"): (2, 1),
        ("deals", "contact"): (2, 1), ("deals", "order"): (1, 1), ("deal_history", "deal"): (4, 2), ("deal_history", "time"): (4, 3),
        ("invoiced_deals", "deal"): (3, 2), ("invoiced_deals", "order"): (2, 1)}
    assert {(r.table_name, r.check_name, r.deal_id, r.failed) for r in per_deal.filter("failed > 0 and check_name = 'deal'").collect()} == {
        ("deal_history", "deal", "7", 2), ("invoiced_deals", "deal", "8", 2)}
    nothing = extract_quality_report(per_deal.limit(0)).collect()
    assert len(nothing) == 10 and all(r.checked == r.failed == 0 for r in nothing)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_regions_add_up_to_the_facts(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    facts = [r.asDict() for r in deal_facts_from(t).withColumn("pc4", pc4(F.col("postcode"))).collect()]
    areas = [r for r in t.postcode_areas.withColumn("pc4", pc4(F.col("postcodevlak"))).collect() if r.pc4]
    blank = ("", "nan", "none")
    staffed = {a.pc4 for a in areas if any((a[c] or "").strip().lower() not in blank for c in ("coach", "bonus_coach", "resterende_coach", "overnemende_coach"))}
    got = {r.region: r for r in regional_analysis(deal_facts_from(t), t.postcode_areas).collect()}
    assert set(got) == {a.pc4[:2] for a in areas} | {f["pc4"][:2] if f["pc4"] else "onbekend" for f in facts}
    for region, r in got.items():
        here = [f for f in facts if (f["pc4"][:2] if f["pc4"] else "onbekend") == region]
        assert r.deals == len(here) and r.active == sum(f["status_bucket"] == "actief" for f in here)
        assert r.revenue == sum({"VOLLEDIG": 205.0, "DROPOUT": 102.5}.get(f["declarabel_type"], 0.0) for f in here)
        assert r.uncovered == sum(f["pc4"] not in staffed for f in here)
        assert r.coaches == len({a.coach for a in areas if a.pc4[:2] == region and (a.coach or "").strip().lower() not in blank})
        assert 0 <= r.recent + r.previous <= r.deals


def test_nightly_run_replaces_the_tables_or_leaves_them(spark, data_root, tmp_path):
    root = str(tmp_path / "nightly")
    tables_dir = os.path.join(data_root, "sf0.001")
    first = nightly.nightly_refresh(spark, tables_dir, root).collect()
    assert len(first) == 36 == len({r.table_name for r in first})
    for name in ("coach_workload", "lead_time_summary", "insurer_kpis", "territory_kpis"):
        job = next(getattr(m, f"{name}_job") for m in (coaches, insurers, lead_times, territories) if hasattr(m, f"{name}_job"))
        assert sorted(map(str, nightly.read_nightly_table(spark, root, name).collect())) == sorted(map(str, job(spark, tables_dir).collect()))

    empty = tmp_path / "empty"
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(empty / f"{name}.parquet"))
    assert nightly.nightly_refresh(spark, str(empty), root).count() == 0
    assert nightly.read_nightly_table(spark, root, "coach_workload").count() == next(r.row_count for r in first if r.table_name == "coach_workload")
