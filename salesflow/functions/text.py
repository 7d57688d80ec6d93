"""Text helpers shared by the cleaning and parsing expressions.

All of them are built-in Spark expressions (Java regular expressions), so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's White_Space property) plus the four ASCII
# separators U+001C..U+001F, which Python's str.isspace also counts.
WS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove outer white space, including tabs and no-break spaces."""
    return F.regexp_replace(col(c), f"^{WS}+|{WS}+$", "")


def remove_ws(c: Column | str) -> Column:
    """Remove every white-space character, inner ones included."""
    return F.regexp_replace(col(c), f"{WS}+", "")


def is_blank(c: Column | str) -> Column:
    """True for an empty string or one made only of white space."""
    return col(c).rlike(f"^{WS}*$")


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the very end of a line."""
    c = col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def basename(c: Column | str) -> Column:
    """The part of a path after the last '/'."""
    return F.substring_index(col(c), "/", -1)


def with_computed(df, **columns: Column):
    """Add ``columns`` computed once per row, in a step of their own.

    The optimizer rewrites a filter on a projected column into a copy of its
    expression and pushes it down; for a CSV split or a date parse that would
    evaluate the costly expression again in the filter. It doesn't look through
    columns that depend on a row's number, so the first one is made to.

    Nor does Spark fuse a step that calls a lambda with the steps around it.
    Fused, the cleaning of a line is one Java method, so large that the JVM
    never compiles it and interprets it for every row. Apart, it is many small ones.
    """
    always = F.exists(F.array(F.monotonically_increasing_id()), lambda i: i >= 0)
    first = next(iter(columns))
    columns[first] = F.when(always, columns[first])
    return df.select("*", *[c.alias(name) for name, c in columns.items()])
