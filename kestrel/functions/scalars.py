"""Column expressions for text parsing and labelling.

All of these compose built-in functions, so they stay inside whole-stage code generation and
never call into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts the sources use.
CONTRACT_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"   # end_date, e.g. 2019-12-01 00:00:00
PROJECT_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"   # board dates, e.g. 2018-06-28T00:00:00Z
GROUPED_AMOUNT = r"^(\d+|\d{1,3}(,\d{3})+)$"                      # 12300000 or 12,300,000


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp_ntz(c, pattern: str = CONTRACT_TIMESTAMP) -> Column:
    """The timestamp (no time zone) a text spells when it has exactly the given layout, else NULL."""
    c = col_(c)
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def label_from_sentinel(c, sentinel: str = "No") -> Column:
    """1 unless the value is exactly the sentinel; a NULL value counts as 1."""
    return (~col_(c).eqNullSafe(F.lit(sentinel))).cast("int")


def sentinel_to_null(c, sentinel: str = "No", pattern: str = CONTRACT_TIMESTAMP) -> Column:
    """The sentinel, NULL and malformed texts become NULL; valid texts become timestamps."""
    c = col_(c)
    return strict_timestamp_ntz(F.nullif(c, F.lit(sentinel)), pattern)


def first_token(c, sep: str = ";") -> Column:
    """Text before the first separator, untrimmed; NULL stays NULL."""
    return F.split_part(col_(c), F.lit(sep), F.lit(1))


def utc_timestamp(c) -> Column:
    """Parse an ISO-8601 text to a timestamp; unparseable text gives NULL."""
    return F.try_to_timestamp(col_(c))


def utc_year(c) -> Column:
    """Calendar year (in UTC, whatever the session zone) of an ISO-8601 text, as an int or NULL."""
    ts = utc_timestamp(c)
    return F.year(F.to_utc_timestamp(ts, F.current_timezone()))


def utc_date(c) -> Column:
    """Calendar day (in UTC, whatever the session zone) of an ISO-8601 text, or NULL."""
    return F.to_utc_timestamp(utc_timestamp(c), F.current_timezone()).cast("date")


def year_text(c) -> Column:
    """Four-digit year of an ISO-8601 text, or '' when missing or unparseable."""
    return F.coalesce(F.lpad(utc_year(c).cast("string"), 4, "0"), F.lit(""))


def clean_sector(c) -> Column:
    """Sector name from `Name!$!share!$!XX`: NULL -> '', exactly '!$!0' -> NULL, else cut at the first
    '!' that has a character after it, then drop a leading '(Historic)'."""
    c = col_(c)
    cut = F.regexp_replace(F.regexp_replace(c, r"!.+", ""), r"^\(Historic\)", "")
    return F.when(c.isNull(), F.lit("")).when(c == F.lit("!$!0"), F.lit(None).cast("string")).otherwise(cut)


def parse_amount(c) -> Column:
    """Keep digits and '.', read as double; NULL when that fails (empty text, several dots)."""
    return F.regexp_replace(col_(c), r"[^0-9.]", "").try_cast("double")


def label_from_presence(c) -> Column:
    """1 when the text is present and not empty (e.g. a closing year, even a future one), else 0."""
    return (F.coalesce(col_(c), F.lit("")) != F.lit("")).cast("int")


def yes_no_violation(c) -> Column:
    """True when a non-NULL value is not exactly 'Yes' or 'No'."""
    c = col_(c)
    return c.isNotNull() & ~c.isin("Yes", "No")
