"""Spreadsheet readers and the display formatter."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from dealflow.functions.labels import format_report, one_decimal_drop_zero
from dealflow.sources.sheets import (
    POSTCODE_AREA_HEADERS, clean_headers, read_invoiced_deals, read_package_names, read_postcode_areas,
)
from dealflow.sources.tables import read_table


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_postcode_sheet_round_trip(spark, data_root):
    """The landed postcode table, written as a sheet with the original headers
    (one padded, one with a stray separator inside quotes), reads back equal."""
    table = read_table(spark, os.path.join(data_root, "odd"), "postcode_areas")
    by_landed = {v: k for k, v in POSTCODE_AREA_HEADERS.items()}
    headers = [by_landed[c] for c in table.columns]
    headers[1] = " " + headers[1] + " "
    headers[2] = headers[2] + ";"
    folder = tempfile.mkdtemp(prefix="sheet-")
    out = os.path.join(folder, "areas")
    (table.toDF(*headers).coalesce(1).write.option("sep", ";").option("header", True)
     .option("quote", '"').option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    back = read_postcode_areas(spark, out, ";")
    assert back.columns == table.columns
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_clean_headers_keeps_first_of_equal_names(spark):
    df = spark.createDataFrame([("a", "b", "c")], ["Lat;", " Lat", "Long"])
    out = clean_headers(df)
    assert out.columns == ["Lat", "Long"]
    assert out.first()["Lat"] == "a"


def test_invoiced_sheet_old_and_new_approval_headers(spark):
    folder = tempfile.mkdtemp(prefix="sheet-")
    # Made-up billing rows: one sheet with the old approval header only, one with both.
    old = _write(folder, "old.csv", "deal_id;mag_worden_gedeclareerd_datum;Factuurdatum\n1;2025-01-02;03-02-2025\n")
    both = _write(folder, "both.csv",
                  "deal_id;mag_worden_gedeclareerd_datum;mag_gedeclareerd_worden_datum\n1;2025-01-02;2025-05-06\n")
    r = read_invoiced_deals(spark, old).first()
    assert (r["mag_gedeclareerd_worden_datum"], r["factuurdatum"], r["verzekeraar"]) == ("2025-01-02", "03-02-2025", None)
    assert read_invoiced_deals(spark, both).first()["mag_gedeclareerd_worden_datum"] == "2025-05-06"


def test_package_sheet_is_optional(spark):
    assert read_package_names(spark, None).count() == 0
    folder = tempfile.mkdtemp(prefix="sheet-")
    path = _write(folder, "p.csv", "Pakketnaam,Coach\n Pakket Noord ,Coach A\nPakket Zuid,\n")
    rows = read_package_names(spark, path, ",").collect()
    assert [r["pakketnaam"] for r in rows] == [" Pakket Noord ", "Pakket Zuid"]


def _python_rule(v):
    if v is None or v != v:
        return "-"
    s = f"{v:.1f}"
    return s[:-2] if s.endswith(".0") else s


def test_display_format_matches_python_rounding(spark):
    values = [i / 100 for i in range(-2000, 2000, 7)] + [0.05, 0.15, 0.25, 0.45, -0.04, 1e9 + 0.05, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["s"] for r in df.select(one_decimal_drop_zero(F.col("v")).alias("s")).collect()]
    assert got == [_python_rule(v) for v in values]


def test_format_report_touches_only_numbers(spark):
    df = spark.createDataFrame([("x", 2.0, 3, None)], "name string, a double, b int, c double")
    assert format_report(df).first().asDict() == {"name": "x", "a": "2", "b": "3", "c": "-"}
