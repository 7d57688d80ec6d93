"""CSV field splitting as JVM expressions.

Every landed file has its own delimiter, so one ``spark.read.csv`` call cannot
read them all. Instead each line is split with ``regexp_extract_all``: a
field that starts with a double quote runs to its closing quote and may hold
delimiters; in any other field a double quote is plain text. The line is
prefixed with the delimiter so that every field is matched together with the
delimiter before it, which keeps empty leading and trailing fields.
Possessive quantifiers keep the regex engine from backtracking or recursing
deeply on long free-text fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.functions.text import col

# Candidate delimiters, in priority order: the first one that occurs in a
# file's header line is that file's delimiter.
DELIMITERS = [",", "\t", ";", " ", ":"]


def _hex(ch: str) -> str:
    return "\\x{%x}" % ord(ch)


def field_pattern(delimiter: str) -> str:
    """Regex whose group 1 is one field, preceded by the delimiter."""
    d = _hex(delimiter)
    return f'(?:{d})("[^"]*+(?:""[^"]*+)*+(?:"[^{d}]*+|$)|[^{d}]*+)'


def open_quote_pattern(delimiter: str) -> str:
    """Regex of a line that ends inside a quoted field: whole fields, then one whose quote isn't closed."""
    d = _hex(delimiter)
    quoted = '"[^"]*+(?:""[^"]*+)*+'
    return f'^(?:(?:{quoted}"[^{d}]*+|(?!")[^{d}]*+){d})*+{quoted}\\z'


def split_fields(value: Column | str, delimiter: Column | str,
                 candidates: list[str] = DELIMITERS) -> Column:
    """``array<string>`` of raw fields (quotes kept), split outside quoted fields.

    ``delimiter`` is a per-row column whose values come from ``candidates``;
    each candidate has its own constant pattern, so patterns compile once.
    """
    value, delimiter = col(value), col(delimiter)
    out = None
    for d in candidates:
        branch = F.regexp_extract_all(F.concat(F.lit(d), value), F.lit(field_pattern(d)), 1)
        out = F.when(delimiter == d, branch) if out is None else out.when(delimiter == d, branch)
    return out


def pattern_for(delimiter: Column | str, candidates: list[str] = DELIMITERS, pattern=field_pattern) -> Column:
    """The field pattern of each row's delimiter, as a string column."""
    delimiter = col(delimiter)
    out = None
    for d in candidates:
        p = F.lit(pattern(d))
        out = F.when(delimiter == d, p) if out is None else out.when(delimiter == d, p)
    return out


def split_with_pattern(value: Column | str, delimiter: Column | str, pattern: Column | str) -> Column:
    """Split like ``split_fields``, with the pattern taken from a column.

    Only a line with a double quote needs the pattern, which is compiled again
    when it changes from one such line to the next.
    """
    value, delimiter = col(value), col(delimiter)
    return F.when(value.contains('"'), F.regexp_extract_all(F.concat(delimiter, value), col(pattern), 1)) \
        .otherwise(F.split(value, delimiter, -1))


def unquote(field: Column) -> Column:
    """Drop enclosing double quotes and turn a doubled quote into one."""
    enclosed = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(enclosed, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def quote_csv(value: Column) -> Column:
    """Quote a value for comma CSV output when it holds ',', '"', CR or LF."""
    needs = value.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(value)
