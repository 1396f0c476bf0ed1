"""The two one-decimal rounding rules the reports use.

``round_half_even`` scales by ten and rounds ties to even (0.15 -> 0.2,
0.45 -> 0.4); it is the rule of array libraries. ``round_binary`` rounds the
exact binary value of the double (0.15 -> 0.1, 0.45 -> 0.5); it is the rule of
scalar rounding. Spark's ``round`` (half up on the decimal form) matches
neither, so neither uses it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.functions.text import col_of


def round_half_even(c: Column | str, digits: int = 1) -> Column:
    scale = F.lit(float(10 ** digits))
    return F.rint(col_of(c).cast("double") * scale) / scale


def round_binary(c: Column | str, digits: int = 1) -> Column:
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", col_of(c).cast("double"), F.lit(pattern)).cast("double")
