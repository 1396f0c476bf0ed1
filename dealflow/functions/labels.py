"""Dutch display labels for report tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow.functions.text import col_of


def decimal_comma(c: Column, digits: int = 1) -> Column:
    """A double as text with ``digits`` decimals (binary rounding) and a comma."""
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.translate(F.call_function("format_number", c.cast("double"), F.lit(pattern)), ".", ",")


def duration_label(seconds: Column | str) -> Column:
    """Seconds as ``1,5 uur`` below 24 hours, else ``2,0 dagen``; null stays null."""
    s = col_of(seconds)
    hours = decimal_comma(s / F.lit(3600.0))
    days = decimal_comma(s / F.lit(86400.0))
    return (
        F.when(s.isNull() | F.isnan(s) | (s < 0), F.lit(None).cast("string"))
        .when(s / F.lit(3600.0) < F.lit(24.0), F.concat(hours, F.lit(" uur")))
        .otherwise(F.concat(days, F.lit(" dagen")))
    )


def one_decimal_drop_zero(c: Column | str) -> Column:
    """Number as text with one decimal, a final ``.0`` dropped; null or NaN as ``-``."""
    c = col_of(c).cast("double")
    txt = F.call_function("format_number", F.when(~F.isnan(c), c), F.lit("0.0"))
    return F.coalesce(F.regexp_replace(txt, r"\.0$", ""), F.lit("-"))


def count_with_pct(n: Column, pct: Column) -> Column:
    """``12 (34.5%)`` labels of bar charts."""
    return F.concat(n.cast("bigint").cast("string"), F.lit(" ("), F.call_function("format_number", pct.cast("double"), F.lit("0.0")), F.lit("%)"))


def euro_label(amount: Column) -> Column:
    """Whole euros with a point as thousands separator: ``€ 1.234``."""
    return F.concat(F.lit("€ "), F.translate(F.format_number(F.rint(amount), 0), ",", "."))


def days_label(days: Column) -> Column:
    return F.concat(F.call_function("format_number", days.cast("double"), F.lit("0.0")), F.lit(" dagen"))


def format_report(df: DataFrame) -> DataFrame:
    """Every numeric column as display text: one decimal, a final ``.0`` dropped,
    missing as ``-``; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.NumericType):
            cols.append(one_decimal_drop_zero(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def revenue_label(n: Column, pct: Column, amount: Column) -> Column:
    """``3 | 42.9%`` and, on a second line, whole euros (``€615``), as on the
    revenue bars; the amount is rounded half to even."""
    return F.concat(one_decimal_drop_zero(n), F.lit(" | "), one_decimal_drop_zero(pct), F.lit("%\n€"),
                    F.rint(amount.cast("double")).cast("bigint").cast("string"))


def share_label(n: Column, pct: Column) -> Column:
    """``12 (34.5%)`` from a count and an already rounded percentage."""
    return F.concat(n.cast("bigint").cast("string"), F.lit(" ("), pct.cast("double").cast("string"), F.lit("%)"))
