import os
import re
from datetime import date, datetime

from pyspark.sql import functions as F

from dealflow.plans.etl import FACT_COLUMNS, deal_facts
from dealflow.plans.extract import export_deal_facts_csv, read_deal_facts_csv
from dealflow.sources import crm
from tests.builders import CALLBACK, COACHING, contacts_df, deals_df, history_df, owners_df, pipelines_df


def props(**kw):
    base = {"createdate": "2025-06-01T10:00:00.000Z", "geboortedatum_bekend": "true", "patient_id": "P1"}
    base.update(kw)
    return base


def sample_deals(spark):
    return deals_df(spark, [
        ("d1", props(dealname="Eerste", dealstage="15413223", hubspot_owner_id="o1", pipeline=COACHING,
                     verzekeraar="Menzis", hoeveelheid_begeleiding="Volledige begeleiding gevolgd",
                     record_id_contactpersoon="c1", hs_v2_date_entered_15413223="1748772000000",
                     hs_v2_date_exited_15413223="2025-06-02T10:00:00.000Z"), 0, 0),
        # A re-landed copy on a later page: the first copy wins.
        ("d1", props(dealname="Eerste (kopie)", dealstage="15413223"), 3, 1),
        ("d2", props(dealname="Terugbel", dealstage="81675521", hubspot_owner_id="o2",
                     broncoach_tekst="  Coach Extern ", verzekeraar="vgz",
                     hoeveelheid_begeleiding="intake en minder dan de helft van de sessies",
                     vgz_voldoende_begeleiding="true", hs_v2_latest_time_in_81675521="5400",
                     hs_v2_date_entered_116831596="2025-05-20T00:00:00.000Z",
                     hs_v2_date_entered_81686449="2025-05-10T00:00:00.000Z"), 1, 0),
        ("d3", props(createdate="2024-12-31T23:59:59Z", dealstage="15413223"), 1, 1),  # before the window
        ("d4", props(createdate="n.v.t."), 1, 2),                                    # unparsable
        (None, props(), 1, 3),                                                        # no id
        ("d5", props(createdate="2026-01-31T23:00:00+02:00", dealstage="999", hubspot_owner_id="zz",
                     record_id_contactpersoon=" "), 2, 0),
        # Original outside the window, copy inside: the copy qualifies.
        ("d6", props(createdate="0000-00-00"), 0, 5),
        ("d6", props(dealname="Zes (kopie)"), 2, 1),
    ])


def test_read_deals_first_landed_in_window(spark):
    got = {r.deal_id: r for r in crm.read_deals(sample_deals(spark)).collect()}
    assert sorted(got) == ["d1", "d2", "d5", "d6"]
    assert got["d1"].properties["dealname"] == "Eerste"
    assert got["d5"].createdate == datetime(2026, 1, 31, 21)
    assert got["d6"].properties["dealname"] == "Zes (kopie)"


def test_stage_dimension_last_occurrence_and_callback(spark):
    stages = {r.stage_id: r for r in crm.stage_dimension(pipelines_df(spark)).collect()}
    assert stages["15413631"].pipeline_id == CALLBACK
    assert stages["15413631"].probability is None
    assert stages["15413226"].stage_label == "Afgesloten" and stages["15413226"].pipeline_label == "Coaching"
    assert stages["15413640"].probability is None
    cb = crm.callback_pipeline(pipelines_df(spark)).collect()
    assert [r.pipeline_id for r in cb] == [CALLBACK]


def test_read_owners(spark):
    got = {r.owner_id: r.owner_name for r in crm.read_owners(owners_df(spark)).collect()}
    assert got == {"o1": "Anna de Vries", "o2": None, "o3": "Bram Jansen"}


def facts(spark):
    contacts = contacts_df(spark, [
        ("c1", {"zip": "1234 AB", "geslacht": "V"}, 0, 0),
        ("c1", {"zip": "9999 ZZ", "geslacht": "M", "aangebracht_door": "Huisarts"}, 4, 0),  # last landed wins
        ("c9", {"zip": "1000"}, 0, 1),
    ])
    history = history_df(spark, [
        ("d1", "hoeveelheid_begeleiding", "", "2025-06-01T00:00:00Z", "CRM_UI"),
        ("d1", "hoeveelheid_begeleiding", "Alleen de intake", "2025-06-05T10:00:00.700Z", "CRM_UI"),
        ("d1", "hoeveelheid_begeleiding", "Alleen de intake", "2025-06-05T10:00:00.700Z", "CRM_UI"),
        ("d1", "hoeveelheid_begeleiding", "Volledig", "junk", "CRM_UI"),
        ("d1", "dealstage", "x", "2025-01-01T00:00:00Z", "CRM_UI"),
        ("d2", "hoeveelheid_begeleiding", " None ", "2025-05-01T00:00:00Z", None),
        ("d2", "hoeveelheid_begeleiding", "Alleen de intake", "1749124800000", None),
    ])
    return deal_facts(sample_deals(spark), pipelines_df(spark), owners_df(spark), contacts, history)


def test_deal_facts_rows(spark):
    f = facts(spark)
    assert f.columns == list(FACT_COLUMNS)
    rows = {r.deal_id: r for r in f.collect()}
    assert sorted(rows) == ["d1", "d2", "d5", "d6"]
    d1, d2, d5 = rows["d1"], rows["d2"], rows["d5"]
    assert (d1.coach_naam, d1.coach_attribuut, d1.status_bucket, d1.pipeline_label) == \
        ("Anna de Vries", "Anna de Vries", "actief", "Coaching")
    assert d1.time_in_stage == "1,0 dagen"
    assert (d1.date_entered_stage, d1.date_exited_stage) == (date(2025, 6, 1), date(2025, 6, 2))
    assert (d1.postcode, d1.geslacht, d1.aangebracht_door) == ("9999 ZZ", "M", "Huisarts")
    assert d1.hoeveelheid_begeleiding_set_op == datetime(2025, 6, 5, 10)
    assert (d1.declarabel_status, d1.declarabel_type) == (True, "VOLLEDIG")
    assert d1.declarabel_op == datetime(2025, 6, 5, 10)
    assert d1.days_to_declarable == round(((4 * 86400) + 0.7) / 86400, 1)
    # Call-back deal: credited to the originating coach, lost by its stage, baseline = earliest inflow.
    assert d2.pipeline_id == CALLBACK and d2.coach_naam == "Onbekend"
    assert d2.coach_attribuut == "Coach Extern" and d2.status_bucket == "verloren"
    assert d2.time_in_stage == "1,5 uur"
    assert d2.declarabel_type == "DROPOUT"
    assert d2.days_to_declarable == round((datetime(2025, 6, 5, 12) - datetime(2025, 5, 10)).total_seconds()
                                          / 86400, 1)
    assert d5.dealstage_label is None and d5.status_bucket == "actief" and d5.coach_naam == "Onbekend"
    assert d5.postcode is None and d5.declarabel_status is False and d5.declarabel_type is None


def test_facts_survive_repartitioning(spark):
    f = facts(spark)
    again = f.repartition(5, "deal_id")
    assert sorted(f.collect()) == sorted(again.collect())


def test_csv_export_round_trip(spark, tmp_path):
    f = facts(spark)
    # Made-up awkward text: separator, quotes, line break, a null token and outer spaces.
    f = f.withColumn("dealname", F.when(F.col("deal_id") == "d1", F.lit(' a;b "c"\nd '))
                     .when(F.col("deal_id") == "d2", F.lit("None")).otherwise(F.col("dealname")))
    path = str(tmp_path / "export")
    export_deal_facts_csv(f, path)
    back = {r.deal_id: r for r in read_deal_facts_csv(spark, path).collect()}
    orig = {r.deal_id: r for r in f.collect()}
    assert back.keys() == orig.keys()
    for k in orig:
        for c in FACT_COLUMNS:
            o, b = orig[k][c], back[k][c]
            if isinstance(o, str) and o in ("", "None", "NA", "nan"):
                assert b is None
            else:
                assert o == b, (k, c, o, b)
    header = open([p for p in (tmp_path / "export").iterdir() if p.name.startswith("part-")][0],
                  encoding="utf-8").readline().rstrip("\n")
    assert header == ";".join(FACT_COLUMNS)


def test_read_deals_matches_duckdb_round_trip(spark, data_root):
    """read_deals keeps the first landed in-window copy with its map unchanged,
    repeated keys included; checked against DuckDB on the odd tables."""
    import duckdb

    from dealflow.plans import extract
    from dealflow.plans import reference_sql

    tables_dir = os.path.join(data_root, "odd")
    got = extract.read_deals_job(spark, tables_dir).select(
        "deal_id", "createdate", F.map_entries("properties").alias("e")).toPandas()
    # createdate parsing is the deal_times rule; reuse its statement for the window test
    times = reference_sql()["deal_times"]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("deals",):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    want = con.sql(f"""
        WITH t AS ({times}),
        created AS (SELECT deal_id, page_id, page_pos, ts FROM t WHERE property = 'createdate')
        SELECT d.deal_id, c.ts AS createdate, map_entries(d.properties) AS e
        FROM deals d JOIN created c USING (deal_id, page_id, page_pos)
        WHERE c.ts >= TIMESTAMP '2025-03-01' AND c.ts < TIMESTAMP '2026-02-01'
        QUALIFY row_number() OVER (PARTITION BY d.deal_id ORDER BY d.page_id, d.page_pos) = 1
    """).df()
    assert len(got) == len(want)
    g = {r.deal_id: (r.createdate, [(x["key"], x["value"]) for x in r.e]) for r in got.itertuples()}
    w = {r.deal_id: (r.createdate, [(x["key"], x["value"]) for x in r.e]) for r in want.itertuples()}
    assert g.keys() == w.keys()
    for k in g:
        assert g[k][0] == w[k][0], k
        assert g[k][1] == w[k][1], k


def test_the_jvm_can_compile_every_step_of_the_fact_table(spark, capsys):
    """It leaves methods from 8,000 bytes on interpreted, which is many times slower."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}  # the plan of large tables
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        deals = deals_df(spark, [("1", {"createdate": "2025-05-01"}, 0, 0)])
        facts = deal_facts(deals, pipelines_df(spark), owners_df(spark), contacts_df(spark, [("c1", {}, 0, 0)]),
                           history_df(spark, [("1", "x", "v", "2025-05-01", None)]))
        facts.explain("codegen")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
