"""Readers of the spreadsheets the reports use, as delimited text files.

Spreadsheet exports arrive as separated text with hand-edited headers: a
header may carry a stray separator or padding, two headers may end up equal
after cleaning, and the approval column has an older spelling. Every reader
takes the separator explicitly, reads every field as text (the jobs parse
dates and numbers themselves, so a bad value becomes null instead of failing
the file), and returns the columns under the landed table names the jobs use.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow.sources.tables import SCHEMAS

# Sheet headers of the postcode-area planning sheet, by landed column name.
POSTCODE_AREA_HEADERS = {
    "Postcodevlak": "postcodevlak", "Woonplaats": "woonplaats", "Lat": "lat", "Long": "long",
    "Coach": "coach", "BonusCoach": "bonus_coach", "Resterende Coach": "resterende_coach",
    "Overnemende Coach": "overnemende_coach", "Resterend Pakket": "resterend_pakket",
}

# Sheet headers of the invoiced-deal sheet that differ from the landed names.
INVOICED_HEADERS = {"Factuurdatum": "factuurdatum", "mag_worden_gedeclareerd_datum": "mag_gedeclareerd_worden_datum"}


def clean_header(name: str) -> str:
    """A header without separators ``;`` and without outer white space."""
    return re.sub(r"^\s+|\s+$", "", name.replace(";", ""))


def clean_headers(df: DataFrame) -> DataFrame:
    """Clean every header; when two become equal, the first column is kept."""
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    seen: set[str] = set()
    keep = []
    for i, name in enumerate(df.columns):
        clean = clean_header(name)
        if clean not in seen:
            seen.add(clean)
            keep.append(F.col(f"_c{i}").alias(clean))
    return positional.select(*keep)


def read_text_sheet(spark: SparkSession, path: str, sep: str, multiline: bool = False) -> DataFrame:
    """A delimited sheet with a header, every field as text, headers cleaned."""
    raw = (spark.read.option("sep", sep).option("header", True).option("inferSchema", False)
           .option("quote", '"').option("escape", '"').option("multiLine", multiline)
           .option("enforceSchema", False).csv(path))
    return clean_headers(raw)


def _landed(df: DataFrame, renames: dict[str, str], table: str) -> DataFrame:
    """Rename sheet headers to landed names and select the landed columns as text;
    a column the sheet lacks is null."""
    present = {renames.get(c, c): c for c in df.columns}
    cols = []
    for f in SCHEMAS[table].fields:
        src = present.get(f.name)
        col = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(col.cast(T.StringType()).alias(f.name))
    return df.select(*cols)


def read_postcode_areas(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The postcode-area planning sheet under the landed ``postcode_areas`` columns."""
    return _landed(read_text_sheet(spark, path, sep), POSTCODE_AREA_HEADERS, "postcode_areas")


def read_invoiced_deals(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The invoiced-deal sheet under the landed ``invoiced_deals`` columns.

    The older approval header is used only when the current one is absent.
    """
    sheet = read_text_sheet(spark, path, sep, multiline=True)
    renames = dict(INVOICED_HEADERS)
    if "mag_gedeclareerd_worden_datum" in sheet.columns:
        renames.pop("mag_worden_gedeclareerd_datum")
        sheet = sheet.drop("mag_worden_gedeclareerd_datum")
    return _landed(sheet, renames, "invoiced_deals")


def read_package_names(spark: SparkSession, path: str | None, sep: str = ";") -> DataFrame:
    """Package names from the first column of the package sheet.

    The sheet is optional: with no path, an empty table with the landed
    ``package_names`` columns is returned.
    """
    if path is None:
        return spark.createDataFrame([], SCHEMAS["package_names"])
    sheet = read_text_sheet(spark, path, sep)
    first: Sequence[str] = sheet.columns[:1]
    second: Sequence[str] = sheet.columns[1:2]
    return sheet.select(
        F.col(f"`{first[0]}`").alias("pakketnaam"),
        (F.col(f"`{second[0]}`") if second else F.lit(None).cast("string")).alias("omschrijving"))
