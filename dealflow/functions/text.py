"""Text cleaning expressions.

CRM text arrives padded with spaces or tabs and with placeholder spellings of
"missing". ``trim`` only removes spaces unless it is told what else to remove, so it
gets every Unicode white-space character. Nearly every rule looks at stripped text, and
trimming costs a fraction of what a regular expression does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE_SPACE = ("\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                "\u2028\u2029\u202f\u205f\u3000")

# Normalised spellings that mean "no value".
BLANK_TOKENS = ("", "nan", "none")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer white space (any Unicode white space); null stays null."""
    return F.btrim(col_of(c), F.lit(_WHITE_SPACE))


def norm(c: Column | str) -> Column:
    """Strip and lower-case, with null as the empty string."""
    return F.lower(strip(F.coalesce(col_of(c), F.lit(""))))


def is_blank(c: Column | str) -> Column:
    """True when the value is null, empty, or spells nan/none; never null."""
    return norm(c).isin(*BLANK_TOKENS)


def null_if_empty(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c != "", c)
