"""Order id cleaning.

Ids are kept as text: case and leading zeros matter, so '007' and '7' are
different orders. Missing-value tokens become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.functions.text import col, remove_ws

# Missing-value tokens of the CSV readers that produced the original loads
# (the empty string plus pandas 1.5's default NA strings), matched exactly
# and case-sensitively.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
]

ID_COLUMNS = ["order_id", "customer_id", "product_id"]


def is_missing(c: Column | str) -> Column:
    """Null, or exactly one of the missing-value tokens."""
    c = col(c)
    return c.isNull() | c.isin(MISSING_TOKENS)


def clean_id(raw: Column | str, squeezed: Column | str) -> Column:
    """The id without white space (``squeezed = remove_ws(raw)``); null for tokens.

    A token is checked both before and after the white space is removed, so
    a padded ' NA ' is null too.
    """
    squeezed = col(squeezed)
    return F.when(is_missing(raw) | is_missing(squeezed), F.lit(None).cast("string")).otherwise(squeezed)
