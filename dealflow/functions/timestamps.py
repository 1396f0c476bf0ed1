"""Timestamp parsing and day arithmetic.

CRM properties carry times as epoch milliseconds, ISO text with or without an
offset, or day/month text, mixed within one column, plus junk. Spreadsheet
dates are ISO or day-first. Every parser here returns null for anything it
cannot read, so bad input never fails a job (Spark's ANSI mode would otherwise
raise). Naive times are UTC; jobs run with the session zone set to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.functions.text import col_of, strip

# Largest epoch millisecond that is still in year 9999.
MAX_EPOCH_MS = 253402300799999

_DIGITS = r"^[0-9]+$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
_TWO_TWO_FOUR = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
_SHEET_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def _epoch_ms(s: Column) -> Column:
    ms = s.try_cast("bigint")
    return F.timestamp_millis(F.when(ms <= F.lit(MAX_EPOCH_MS), ms))


def parse_crm_timestamp(c: Column | str) -> Column:
    """Mixed-format CRM time text to a UTC timestamp.

    All digits are epoch milliseconds (null beyond year 9999). Otherwise ISO date or
    date-time (offset honoured, UTC if none), then month-first ``mm-dd-yyyy``, then
    day-first ``dd-mm-yyyy``. Anything else, such as blank, nan, none or nat, gives null.
    """
    s = strip(col_of(c))
    # No text has two of these forms. The most frequent one comes first.
    return (
        F.when(s.rlike(_ISO), s.try_cast("timestamp"))
        .when(s.rlike(_DIGITS), _epoch_ms(s))
        .when(s.rlike(_TWO_TWO_FOUR), F.coalesce(F.try_to_timestamp(s, F.lit("MM-dd-yyyy")), F.try_to_timestamp(s, F.lit("dd-MM-yyyy"))))
    )


def parse_sheet_date(c: Column | str) -> Column:
    """Spreadsheet date text to a timestamp: ISO ``yyyy-mm-dd[ hh:mm:ss]`` or
    day-first ``dd-mm-yyyy``; blank, NaT and anything else give null."""
    s = strip(col_of(c))
    return (
        F.when(s.rlike(_SHEET_ISO), s.try_cast("timestamp"))
        .when(s.rlike(_TWO_TWO_FOUR), F.try_to_timestamp(s, F.lit("dd-MM-yyyy")))
    )


def seconds_between(end: Column, start: Column) -> Column:
    """Exact elapsed seconds from ``start`` to ``end`` as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def floor_days(end: Column, start: Column) -> Column:
    """Whole elapsed days, rounded down (so one hour before gives -1)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000.0)).cast("bigint")


def midnight(d: Column) -> Column:
    """A date as the timestamp of its midnight."""
    return d.cast("timestamp")
