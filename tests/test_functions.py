from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dealflow.functions.labels import duration_label
from dealflow.functions.rounding import round_binary, round_half_even
from dealflow.functions.text import is_blank, norm, strip
from dealflow.functions.timestamps import floor_days, parse_crm_timestamp, parse_sheet_date


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


CRM_CASES = [
    ("1740787200000", datetime(2025, 3, 1)),
    ("2025-03-04T10:00:00+02:00", datetime(2025, 3, 4, 8)),
    ("2025-03-04T10:00:00.000Z", datetime(2025, 3, 4, 10)),
    ("2025-03-04", datetime(2025, 3, 4)),
    ("2025-03-04 12:44:48", datetime(2025, 3, 4, 12, 44, 48)),
    ("03-04-2025", datetime(2025, 3, 4)),
    ("13-04-2025", datetime(2025, 4, 13)),
    (" None ", None), ("nan", None), ("NaT", None), ("", None), (None, None),
    ("999999999999999999", None), ("0000-00-00", None), ("n.v.t.", None),
    ("  1740787200000 ", datetime(2025, 3, 1)),
]


@pytest.mark.parametrize("raw,expected", CRM_CASES)
def test_crm_timestamps(spark, raw, expected):
    assert one_col(spark, [raw], parse_crm_timestamp) == [expected]


SHEET_CASES = [
    ("03-04-2025", datetime(2025, 4, 3)),
    ("2025-03-04 10:00:00", datetime(2025, 3, 4, 10)),
    ("2025-03-25", datetime(2025, 3, 25)),
    ("NaT", None), ("", None), (None, None), ("31-02-2025", None),
]


@pytest.mark.parametrize("raw,expected", SHEET_CASES)
def test_sheet_dates(spark, raw, expected):
    assert one_col(spark, [raw], parse_sheet_date) == [expected]


def test_half_even_and_binary_rounding(spark):
    vals = [0.15, 0.45, 0.25, 2.675, -0.05, 10.0]
    assert one_col(spark, vals, lambda c: round_half_even(c, 1), "double") == [0.2, 0.4, 0.2, 2.7, -0.0, 10.0]
    assert one_col(spark, vals, lambda c: round_binary(c, 1), "double") == [
        round(v, 1) for v in vals]


def test_binary_rounding_matches_python_on_a_grid(spark):
    vals = [i / 100 for i in range(-2000, 2000)]
    got = one_col(spark, vals, lambda c: round_binary(c, 1), "double")
    assert got == [round(v, 1) for v in vals]


def test_duration_labels(spark):
    secs = [5400.0, 86399.0, 86400.0, 1728000.0, -1.0, None, float("nan"), 0.0]
    assert one_col(spark, secs, duration_label, "double") == [
        "1,5 uur", "24,0 uur", "1,0 dagen", "20,0 dagen", None, None, None, "0,0 uur"]


def test_floor_days_rounds_down(spark):
    df = spark.createDataFrame([(datetime(2025, 1, 1, 23), datetime(2025, 1, 2, 1)),
                                (datetime(2025, 1, 2, 1), datetime(2025, 1, 2, 0))], "a timestamp, b timestamp")
    assert [r[0] for r in df.select(floor_days(F.col("b"), F.col("a"))).collect()] == [0, -1]


def test_text_helpers(spark):
    vals = ["\t Ja  ", None, " None ", "nan", "x"]
    assert one_col(spark, vals, strip) == ["Ja", None, "None", "nan", "x"]
    assert one_col(spark, vals, norm) == ["ja", "", "none", "nan", "x"]
    assert one_col(spark, vals, is_blank) == [False, True, True, True, False]


def test_broadcast_hint_only_below_the_row_limit(spark):
    from dealflow.session import broadcast_if_small

    df = spark.range(5)
    assert broadcast_if_small(df, 3) is df
    hinted = broadcast_if_small(df, 5)
    assert hinted is not df
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()


def test_repeated_map_keys_keep_the_first_value(spark, tmp_path):
    """Made-up maps, some repeating a key, landed through Parquet as the CRM
    export lands them; lookups and entry lists agree with a brute-force
    first-value rule."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    from dealflow.sources.crm import first_entries, prop

    rows = [
        ("a", [("k", "1"), ("j", "2"), ("k", "3")]),
        ("b", [("k", None), ("k", "4")]),
        ("c", [("x", "5")]),
        ("d", []),
    ]
    table = pa.table({"id": [r[0] for r in rows],
                      "properties": pa.array([r[1] for r in rows], pa.map_(pa.string(), pa.string()))})
    pq.write_table(table, str(tmp_path / "maps.parquet"))
    df = spark.read.parquet(str(tmp_path / "maps.parquet"))
    got = {r["id"]: (r["k"], [(e["key"], e["value"]) for e in r["firsts"]])
           for r in df.select("id", prop("k").alias("k"), first_entries(F.col("properties")).alias("firsts")).collect()}
    for rid, entries in rows:
        firsts = []
        for k, v in entries:
            if k not in [x for x, _ in firsts]:
                firsts.append((k, v))
        assert got[rid] == (dict(firsts).get("k"), firsts), rid


def test_strip_removes_every_unicode_white_space(spark):
    char = F.decode(F.unhex(F.lpad(F.hex("id"), 4, "0")), "UTF-16BE")
    chars = spark.range(0x10000).filter("id not between 55296 and 57343").select(F.concat(char, F.lit("a b"), char, F.lit(" ")).alias("v"))
    wrong = chars.filter(strip("v") != F.regexp_replace("v", r"(?U)^\s+|\s+$", ""))
    assert wrong.count() == 0
    assert chars.filter(strip("v") == "a b").count() == 25
