"""Quantity and price parsing into exact decimals.

A comma is read as the decimal mark ('12,5' is 12.5, and '1,234' is 1.234),
spaces are thousands separators, and anything that is not a plain number
defaults to 0. Values are rounded half away from zero to four places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.functions.ids import is_missing
from salesflow.functions.text import col, strip_ws

AMOUNT_TYPE = "decimal(18,4)"

# Optional sign, digits with at most one '.', optional exponent; at least one digit.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Largest magnitude accepted; 1e14 and above defaults to 0.
_LIMIT = 10 ** 14


def amount_text(c: Column | str) -> Column:
    """Commas to dots, outer white space and inner spaces removed."""
    return F.replace(strip_ws(F.translate(col(c), ",", ".")), F.lit(" "), F.lit(""))


def amount_value(text: Column | str) -> Column:
    """decimal(38,4) of a cleaned amount text (see ``amount_text``), or null.

    ``text`` should be a column, not an expression, since it is read several
    times.
    """
    text = col(text)
    # Only the exponent mark matters; a full case mapping would cost more than the rest of the parse.
    lower = F.translate(text, "E", "e")
    has_exp = F.instr(lower, "e") > 0
    exponent = F.substring_index(lower, "e", -1).try_cast("int")
    # An exponent of 1000 or more would make the decimal cast build a huge
    # number; its value is known without it.
    huge = has_exp & (exponent.isNull() | (F.abs(exponent) >= 1000))
    mantissa_zero = ~F.substring_index(lower, "e", 1).rlike("[1-9]")
    return (
        F.when(~text.rlike(_NUMBER), F.lit(None).cast("decimal(38,4)"))
        .when(~text.contains("e") & ~text.contains("E"), text.try_cast("decimal(38,4)"))
        .when(huge & (mantissa_zero | F.substring_index(lower, "e", -1).startswith("-")),
              F.lit(0).cast("decimal(38,4)"))
        .when(huge, F.lit(None).cast("decimal(38,4)"))
        .otherwise(text.try_cast("decimal(38,4)"))
    )


def amount_ok(raw: Column | str, value: Column | str) -> Column:
    """True when the raw field is not a missing token and its value is usable."""
    value = col(value)
    return F.coalesce(
        ~is_missing(raw) & value.isNotNull() & (F.abs(value) < F.lit(_LIMIT)),
        F.lit(False),
    )


def final_amount(ok: Column | str, value: Column | str) -> Column:
    """The decimal(18,4) amount, 0 where it is not usable."""
    return F.when(col(ok), col(value).cast(AMOUNT_TYPE)).otherwise(F.lit(0).cast(AMOUNT_TYPE))
