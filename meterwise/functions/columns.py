"""Column expressions shared by the reports.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical bill statuses; stored spellings match them ignoring case and trailing spaces.
UNPAID, OVERDUE, PAID = "Unpaid", "Overdue", "Paid"
OPEN_STATUSES = (UNPAID, OVERDUE)

# The utilities that get their own column in the monthly revenue pivot.
PIVOT_UTILITIES = ("Electricity", "Water", "Gas")

# Currency label used in chart captions.
CURRENCY = "Rs."

# Shown for an open-ended tariff band.
INFINITY = "∞"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_key(c: str | Column) -> Column:
    """Comparison key ignoring letter case and trailing spaces (leading spaces count)."""
    return F.upper(F.rtrim(_col(c)))


def canonical_or_null(c: str | Column, names=(UNPAID, OVERDUE, PAID)) -> Column:
    """The canonical spelling among ``names`` that ``c`` matches, else NULL."""
    key = fold_key(c)
    out = F.lit(None).cast("string")
    for name in reversed(names):
        out = F.when(key == name.upper(), F.lit(name)).otherwise(out)
    return out


def canonical_status(c: str | Column) -> Column:
    """Canonical bill status; any other value (leading spaces, Void, NULL) is kept."""
    return F.coalesce(canonical_or_null(c), _col(c))


def is_open(status: str | Column) -> Column:
    """True for an open bill, given a canonical status column."""
    return _col(status).isin(*OPEN_STATUSES)


def parse_bound(value, name: str = "date") -> str:
    """Normalise a date or timestamp parameter to ISO text.

    Accepts ``datetime.date``, ``datetime.datetime`` or text in the form
    ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``.  A bare date means midnight.
    Raises ``ValueError`` for a missing or unparsable value.
    """
    if value is None or (isinstance(value, str) and not value.strip()):
        raise ValueError(f"missing {name}")
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day).isoformat(sep=" ")
    if isinstance(value, str):
        text = value.strip()
        try:
            if len(text) == 10:
                parsed = dt.datetime.combine(dt.date.fromisoformat(text), dt.time())
            else:
                parsed = dt.datetime.fromisoformat(text)
        except ValueError as exc:
            raise ValueError(f"unparsable {name}: {value!r}") from exc
        if parsed.tzinfo is not None:
            raise ValueError(f"{name} must be local wall-clock time: {value!r}")
        return parsed.isoformat(sep=" ")
    raise ValueError(f"unparsable {name}: {value!r}")


def ts(value, name: str = "date") -> Column:
    """A ``timestamp_ntz`` literal, immune to the session time zone."""
    return F.lit(parse_bound(value, name)).cast("timestamp_ntz")


def in_closed_range(c: str | Column, start, end) -> Column:
    """``start <= c <= end``, both ends included; a bare ``end`` date means midnight."""
    return _col(c).between(ts(start, "start"), ts(end, "end"))


def trailing_days(c: str | Column, as_of, days: int) -> Column:
    """``as_of - days <= c <= as_of`` with the time of day kept."""
    upper = ts(as_of, "as_of")
    return _col(c).between(upper - F.make_dt_interval(F.lit(days)), upper)


def month_start(c: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(_col(c), "MM")


def month_label(c: str | Column) -> Column:
    """English month name and year, e.g. 'November 2025'."""
    return F.date_format(_col(c), "MMMM yyyy")


def day_label(c: str | Column) -> Column:
    """Calendar day as 'yyyy-MM-dd' text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def round_half_away(c: str | Column, places: int) -> Column:
    """Decimal rounding with halves away from zero (Spark's ROUND is HALF_UP)."""
    return F.round(_col(c), places)


def format_whole(c: str | Column) -> Column:
    """Whole number with comma separators, halves away from zero ('1,234,568')."""
    return F.format_number(round_half_away(c, 0), 0)


def format_money(c: str | Column) -> Column:
    """Two decimals with comma separators; NULL reads '0.00' ('1,234,567.50')."""
    return F.format_number(round_half_away(F.coalesce(_col(c), F.lit(0)), 2), 2)


def plain_number(c: str | Column) -> Column:
    """Plain decimal text without trailing fractional zeros or point ('12.5', '30', '0')."""
    text = _col(c).cast("string")
    trimmed = F.regexp_replace(text, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")


def band_label(min_units: str | Column, max_units: str | Column) -> Column:
    """'min - max' band label; a NULL or zero maximum is open ('90 - ∞')."""
    upper = _col(max_units)
    top = F.when(upper.isNull() | (upper == 0), F.lit(INFINITY)).otherwise(plain_number(upper))
    return F.concat(plain_number(min_units), F.lit(" - "), top)


def blank(c: str | Column) -> Column:
    """NULL or the empty string (a single space is a value)."""
    return _col(c).isNull() | (_col(c) == "")


def sha256_id(prefix: str, c: str | Column) -> Column:
    """Stable ID: ``prefix`` + lower-case hex SHA-256 of the decimal text of ``c``."""
    return F.concat(F.lit(prefix), F.sha2(_col(c).cast("string"), 256))


def dec(value: str, type_: str) -> Column:
    """A typed decimal literal."""
    return F.lit(value).cast(type_)
