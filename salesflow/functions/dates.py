"""Order date parsing.

Senders write dates in many forms. ``parse_order_date`` tries a fixed list of
forms in order and keeps the first that names a real calendar date; anything
else is replaced by the run time ``as_of`` and flagged. All forms are parsed
from regular-expression groups with ``try_make_timestamp_ntz``, so an
impossible date such as 2024-02-30 yields null instead of an error, and the
whole parse stays a JVM expression.
"""

from __future__ import annotations

import datetime as dt
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.functions.ids import is_missing
from salesflow.functions.text import col, strip_ws

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

# Years a parsed order date may fall in; others count as unreadable.
MIN_YEAR, MAX_YEAR = 1677, 2262

ISO = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
       r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z")
YMD_SLASH = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z"
AB_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})\z"
MONTH_NAME = r"^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})\z"
STORED = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?)?\z"
DATE_WITH_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?\z"


def as_of_literal(as_of: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; a bare datetime literal would carry a zone."""
    text = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def _group(text: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(text, pattern, i)


def _int(c: Column) -> Column:
    return F.when(c == "", None).otherwise(c.cast("int"))


def _seconds(ss: Column, frac: Column) -> Column:
    """Seconds with up to six fraction digits (further digits are cut)."""
    whole = F.when(ss == "", "00").otherwise(ss)
    fraction = F.rpad(F.substring(frac, 1, 6), 6, "0")
    return F.concat(whole, F.lit("."), fraction).cast("decimal(8,6)")


def make_timestamp(y: Column, m: Column, d: Column, hh: Column | None = None,
                   mi: Column | None = None, secs: Column | None = None) -> Column:
    """A ``timestamp_ntz`` from parts, or null when they name no real instant."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        y, m, d,
        hh if hh is not None else zero,
        mi if mi is not None else zero,
        secs if secs is not None else F.lit(0).cast("decimal(8,6)"),
    )


_OFFSET = r"(?:Z|[+-][0-9]{2}:[0-9]{2})\z"


def _parts(text: Column, pattern: str) -> Column:
    return F.split(text, pattern)


def _iso(text: Column) -> Column:
    """ISO date or date-time; an offset is applied to reach UTC, then dropped.

    The shape is checked with one regular expression; the value itself is
    read by Spark's timestamp cast, which rejects impossible dates and times.
    """
    n = F.length(text)
    zulu = text.endswith("Z")
    offset = ~zulu & text.rlike(_OFFSET)
    core = F.when(zulu, text.substr(F.lit(1), n - 1)).when(offset, text.substr(F.lit(1), n - 6)).otherwise(text)
    fraction = F.substring_index(core, ".", -1)
    # Fraction digits beyond microseconds are cut, not rounded.
    trimmed = F.when(core.contains(".") & (F.length(fraction) > 6),
                     core.substr(F.lit(1), F.length(core) - F.length(fraction) + 6)).otherwise(core)
    ts = trimmed.try_cast("timestamp_ntz")
    sign = F.when(F.substring(text, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.when(offset, sign * (F.substring(text, -5, 2).cast("int") * 60 + F.substring(text, -2, 2).cast("int")))
    utc = F.when(offset, F.timestamp_add("MINUTE", -minutes, ts)).otherwise(ts)
    # Most dates have no time, and need none of this.
    return F.when(text.rlike(ISO), F.when(n == 10, text.try_cast("timestamp_ntz")).otherwise(utc))


def _slash_date(text: Column, pattern: str, y: int, m: int, d: int) -> Column:
    p = _parts(text, "/")
    return F.when(text.rlike(pattern),
                  make_timestamp(p[y].cast("int"), p[m].cast("int"), p[d].cast("int")))


def _ymd_slash(text: Column) -> Column:
    return _slash_date(text, YMD_SLASH, 0, 1, 2)


def _mdy_slash(text: Column) -> Column:
    return _slash_date(text, AB_SLASH, 2, 0, 1)


def _dmy_slash(text: Column) -> Column:
    return _slash_date(text, AB_SLASH, 2, 1, 0)


def _compact(text: Column) -> Column:
    return F.when(text.rlike(COMPACT), make_timestamp(
        text.substr(1, 4).cast("int"), text.substr(5, 2).cast("int"), text.substr(7, 2).cast("int")))


def _month_name(text: Column) -> Column:
    p = _parts(text, "[ ,]+")
    name = F.translate(p[0], ascii_uppercase, ascii_lowercase)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), name).cast("int")
    return F.when(text.rlike(MONTH_NAME), make_timestamp(p[2].cast("int"), month, p[1].cast("int")))


def date_forms(text: Column | str) -> Column:
    """The first readable form of a stripped date text, or null; no range check.

    Forms, in order: ISO date with optional time and offset (converted to
    UTC, then dropped), yyyy/M/d, M/d/yyyy, d/M/yyyy, yyyyMMdd and
    'Mon d, yyyy'. ``text`` should be a column, since every form reads it.
    """
    text = col(text)
    return F.coalesce(_iso(text), _ymd_slash(text), _mdy_slash(text), _dmy_slash(text),
                      _compact(text), _month_name(text))


def date_ok(raw: Column | str, parsed: Column | str) -> Column:
    """True for a real date within 1677..2262 read from a field that is not a token."""
    return F.coalesce(~is_missing(raw) & F.year(col(parsed)).between(MIN_YEAR, MAX_YEAR), F.lit(False))


def final_date(ok: Column | str, parsed: Column | str, as_of: dt.datetime | str) -> Column:
    """The parsed date, or ``as_of`` where it is not usable."""
    return F.when(col(ok), col(parsed)).otherwise(as_of_literal(as_of))


def stored_order_date(c: Column | str) -> Column:
    """Order date text of the stored table ('yyyy-MM-dd[ HH:mm:ss[.ffffff]]').

    One shape check, then Spark's timestamp cast reads the value and rejects
    impossible dates and times.
    """
    text = col(c)
    return F.when(text.rlike(STORED), text.try_cast("timestamp_ntz"))


def month_of_text(c: Column | str) -> Column:
    """'yyyy-MM' of a date text that starts with a real 'yyyy-MM-dd', else null.

    The date may stand alone or be followed by a space or 'T' and a time.
    """
    text = col(c)
    valid = text.rlike(DATE_WITH_TIME) & F.substring(text, 1, 10).try_cast("date").isNotNull()
    return F.when(valid, F.substring(text, 1, 7))


def month_label(ts: Column | str) -> Column:
    """'yyyy-MM' of a timestamp."""
    return F.date_format(col(ts), "yyyy-MM")


def date_format_class(text: Column | str) -> Column:
    """Which written form a stripped date text uses, for profiling.

    ``text`` should be a column holding the field with outer white space removed.
    """
    text = col(text)
    iso_dt = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
    first = F.regexp_extract(text, AB_SLASH, 1)
    return (
        F.when(text.isNull() | (text == ""), "empty")
        .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), "iso_date")
        .when(text.rlike(iso_dt + "$"), "iso_datetime")
        .when(text.rlike(iso_dt + r"(?:Z|[+-][0-9]{2}:[0-9]{2})$"), "iso_offset")
        .when(text.rlike(YMD_SLASH), "ymd_slash")
        .when(text.rlike(AB_SLASH) & (first.cast("int") > 12), "dmy_slash")
        .when(text.rlike(AB_SLASH), "mdy_slash")
        .when(text.rlike(r"^[0-9]{8}$"), "compact")
        .when(text.rlike(MONTH_NAME) & F.lower(F.substring(text, 1, 3)).isin(MONTH_ABBREVIATIONS),
              "month_name")
        .otherwise("other")
    )


def file_date(source_file: Column | str) -> Column:
    """First real date 'yyyy-MM-dd' that follows 'sales_data_' in a file name."""
    candidates = F.regexp_extract_all(col(source_file), F.lit(r"sales_data_([0-9]{4}-[0-9]{2}-[0-9]{2})"), 1)
    dates = F.transform(
        candidates,
        lambda x: make_timestamp(x.substr(1, 4).cast("int"), x.substr(6, 2).cast("int"),
                                 x.substr(9, 2).cast("int")).cast("date"),
    )
    return F.get(F.filter(dates, lambda d: d.isNotNull()), 0)
