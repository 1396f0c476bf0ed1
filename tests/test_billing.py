from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dealflow.operators.billing import clean_insurer, with_policy_a, with_policy_b, with_policy_c

GUIDANCE = ["alleen de intake", "intake en eerste themasessie", "intake en minder dan de helft van de sessies",
            "intake en meer dan de helft van de sessies", "volledige begeleiding gevolgd", "", "iets anders"]
# Expected type per guidance row for insurer groups VGZ, DSW and other (flags set).
TABLE = {
    "vgz": [None, None, "DROPOUT", "VOLLEDIG", "VOLLEDIG", None, None],
    "dsw": [None, "VOLLEDIG", "VOLLEDIG", "VOLLEDIG", "VOLLEDIG", None, None],
    "menzis": ["DROPOUT", "VOLLEDIG", "VOLLEDIG", "VOLLEDIG", "VOLLEDIG", None, None],
}

A_COLS = "deal_id string, verzekeraar string, hoeveelheid_begeleiding string, vgz_voldoende_begeleiding string, " \
         "dsw_1e_sessie_is_geweest string, geboortedatum_bekend string, patient_id string"


def policy_a(spark, rows):
    df = spark.createDataFrame(rows, A_COLS)
    return {r.deal_id: (r.record_valid, r.declarabel_status, r.declarabel_type)
            for r in with_policy_a(df).collect()}


def test_policy_a_decision_table(spark):
    rows = []
    for ins in TABLE:
        for i, g in enumerate(GUIDANCE):
            rows.append((f"{ins}-{i}", f" {ins.upper()} ", g.capitalize(), " TRUE", "true ", "true", "P1"))
    got = policy_a(spark, rows)
    for ins, expected in TABLE.items():
        for i, want in enumerate(expected):
            assert got[f"{ins}-{i}"] == (True, want is not None, want), (ins, GUIDANCE[i])


def test_policy_a_group_member_without_flag_is_not_billable(spark):
    got = policy_a(spark, [
        ("a", "vgz", "volledige begeleiding gevolgd", "Ja", "true", "true", "P"),
        ("b", "dsw", "volledige begeleiding gevolgd", "true", None, "true", "P"),
        ("c", "unive", "intake en minder dan de helft van de sessies", "true", None, "true", "P"),
        ("d", "univé", "alleen de intake", None, None, "true", "P"),
    ])
    assert got["a"] == (True, False, None)
    assert got["b"] == (True, False, None)
    assert got["c"] == (True, True, "DROPOUT")
    # The accented spelling is not a group member, so it is billed as "other".
    assert got["d"] == (True, True, "DROPOUT")


def test_policy_a_record_validity(spark):
    got = policy_a(spark, [
        ("unknown", "Onbekend", "alleen de intake", None, None, "true", "P"),
        ("no-birth", "cz", "alleen de intake", None, None, "false", "P"),
        ("no-patient", "cz", "alleen de intake", None, None, "true", " nan "),
        ("null-ins", None, "alleen de intake", None, None, "true", "P"),
        ("ok", "cz", "alleen de intake", None, None, " True ", "P"),
    ])
    assert got["unknown"] == (False, False, None)
    assert got["no-birth"] == (False, False, None)
    assert got["no-patient"] == (False, False, None)
    assert got["null-ins"] == (False, False, None)
    assert got["ok"] == (True, True, "DROPOUT")


B_COLS = ("deal_id string, verzekeraar string, begeleiding string, vgz_voldoende string, dsw_sessie string, "
          "dealstage string, date_entered_stage date, createdate timestamp, status_bucket string, "
          "days_to_declarable double, coach_attribuut string")


def policy_b(spark, rows):
    df = spark.createDataFrame(rows, B_COLS)
    return {r.deal_id: r for r in with_policy_b(df).collect()}


def test_policy_b_cutoffs(spark):
    t0 = datetime(2024, 11, 1)
    got = policy_b(spark, [
        ("cz-at", "CZ", None, None, None, "x", None, t0, "actief", None, None),
        ("cz-after", "CZ", None, None, None, "x", None, datetime(2024, 11, 1, 0, 0, 1), "actief", None, "C"),
        ("dsw-at", "DSW", None, None, "Ja", "x", None, datetime(2024, 8, 1), "verloren", 3.0, "C"),
        ("dsw-true", "DSW", None, None, "true", "x", None, datetime(2024, 9, 1), "actief", None, "C"),
        ("vgz-closed", "vgz", "Alleen de intake", " Ja ", None, "15413226", datetime(2024, 11, 2).date(),
         datetime(2024, 1, 1), "actief", None, "C"),
        ("ku-match", "Kuuk", "intake en minder dan de helft", "Ja", None, "x", None, datetime(2025, 1, 1),
         "actief", None, "C"),
        ("blank", "  ", None, None, None, "x", None, datetime(2025, 1, 1), "actief", None, "C"),
        ("started", "Menzis", None, None, None, "15413223", datetime(2024, 10, 1).date(), datetime(2025, 1, 1),
         "actief", None, "C"),
    ])
    assert got["cz-at"].billing_type == "Niet declarabel" and got["cz-at"].coach == "Onbekend"
    assert got["cz-after"].billing_type == "Volledig"
    assert got["dsw-at"].billing_type == "Volledig" and got["dsw-at"].is_won and got["dsw-at"].is_lost
    assert got["dsw-at"].days_to_revenue == 3.0
    assert got["dsw-true"].billing_type == "Niet declarabel"
    assert got["vgz-closed"].billing_type == "Dropout"
    assert got["vgz-closed"].billable_date == datetime(2024, 11, 2)
    assert got["ku-match"].billing_type == "Dropout"
    assert got["blank"].billing_type == "Niet declarabel"
    # In-guidance stage starts at its entry date, before the other cut-off.
    assert got["started"].billing_type == "Niet declarabel"


def test_clean_insurer(spark):
    vals = [" zk ", "ZK", None, "univé", "univé", "achmea", "cz", "CZ", "nan", "None", ""]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(clean_insurer(F.col("v"))).collect()]
    assert got == ["Zilveren Kruis", "ZK", "Onbekend", "Unive", "univé", "Zilveren Kruis", "cz", "CZ",
                   "Onbekend", "Onbekend", "Onbekend"]


def test_policy_c(spark):
    from tests.builders import invoiced_df
    inv = invoiced_df(spark, [
        ("1", "2025-01-01", "03-04-2025", None, None, "Volledige begeleiding", "True", " zk ", "actief", "1990"),
        ("2", None, "2025-04-03 10:00:00", None, None, "100% online", None, "CZ", None, "19xx"),
        ("3", None, "2025-04-03", None, None, "Alleen de intake", None, None, None, ""),
        ("4", None, "NaT", None, None, None, None, "VGZ", " Verloren ", "onbekend"),
        ("5", None, None, None, None, None, None, "VGZ", None, None),
        ("5", None, None, None, None, None, None, "VGZ", None, None),
    ])
    created = spark.createDataFrame([("1", datetime(2025, 4, 3, 12)), ("2", datetime(2025, 3, 1))],
                                    "deal_id string, created timestamp")
    rows = with_policy_c(inv, created).orderBy("deal_id").collect()
    assert len(rows) == 6
    r = {x.deal_id: x for x in rows}
    assert (r["1"].status, r["1"].value, r["1"].days_to_approval, r["1"].age, r["1"].insurer) == \
        ("Volledig", 205.0, -1, 36, "Zilveren Kruis")
    assert (r["2"].status, r["2"].value, r["2"].days_to_approval, r["2"].age) == ("Volledig", 205.0, 33, None)
    assert (r["3"].status, r["3"].value, r["3"].days_to_approval, r["3"].insurer) == \
        ("Deel/Dropout", 102.5, None, "Onbekend")
    assert (r["4"].status, r["4"].is_billable, r["4"].value) == ("Verloren (Niet declarabel)", False, 0.0)
    assert r["5"].status == "Lopende Pipeline"
