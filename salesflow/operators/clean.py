"""Cleaning of parsed order lines into typed order rows.

All steps are column expressions over the parsed lines, fused by whole-stage
code generation into the stage that splits the lines; nothing here shuffles.
The work is laid out in successive projections so that each costly
intermediate (a squeezed id, a stripped date text, a parsed value) is
computed once as a column and then read by the cheap checks after it.
Rows lacking an id are set aside, never dropped silently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.amounts import amount_ok, amount_text, amount_value, final_amount
from salesflow.functions.dates import date_forms, date_ok, final_date
from salesflow.functions.ids import ID_COLUMNS, clean_id
from salesflow.functions.text import remove_ws, strip_ws, with_computed

CLEAN_COLUMNS = ["source_file", "line_no", "order_id", "customer_id", "product_id",
                 "quantity", "price", "order_date"]
_RAW = [*ID_COLUMNS, "quantity", "price", "order_date"]


def cleaned_lines(parsed: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Every parsed line with cleaned values, default flags and ``has_keys``.

    Output columns: the input's other columns (such as feed), the three
    cleaned ids, quantity and price as decimal(18,4) with
    ``quantity_defaulted`` / ``price_defaulted`` / ``amount_defaulted``,
    order_date as timestamp_ntz with ``date_defaulted``, and ``has_keys``.
    """
    extra = [c for c in parsed.columns if c not in _RAW]
    s1 = with_computed(
        parsed.select(*extra, *[F.col(c).alias(f"_raw_{c}") for c in _RAW]),
        **{f"_sq_{c}": remove_ws(f"_raw_{c}") for c in ID_COLUMNS},
        _qt=amount_text("_raw_quantity"), _pt=amount_text("_raw_price"), _dt=strip_ws("_raw_order_date"),
    )
    s2 = with_computed(s1, _qv=amount_value("_qt"), _pv=amount_value("_pt"), _dp=date_forms("_dt"))
    s3 = with_computed(
        s2,
        **{c: clean_id(f"_raw_{c}", f"_sq_{c}") for c in ID_COLUMNS},
        _qok=amount_ok("_raw_quantity", "_qv"), _pok=amount_ok("_raw_price", "_pv"), _dok=date_ok("_raw_order_date", "_dp"),
    )
    return s3.select(
        *extra, *ID_COLUMNS,
        final_amount("_qok", "_qv").alias("quantity"),
        final_amount("_pok", "_pv").alias("price"),
        final_date("_dok", "_dp", as_of).alias("order_date"),
        (~F.col("_qok")).alias("quantity_defaulted"),
        (~F.col("_pok")).alias("price_defaulted"),
        (~(F.col("_qok") & F.col("_pok"))).alias("amount_defaulted"),
        (~F.col("_dok")).alias("date_defaulted"),
        (F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
         & F.col("product_id").isNotNull()).alias("has_keys"),
    )


def clean_order_ids(parsed: DataFrame) -> DataFrame:
    """The three ids of every parsed line without white space or missing tokens."""
    s1 = parsed.select("source_file", "line_no", *[F.col(c).alias(f"_raw_{c}") for c in ID_COLUMNS],
                       *[remove_ws(c).alias(f"_sq_{c}") for c in ID_COLUMNS])
    out = with_computed(s1, **{c: clean_id(f"_raw_{c}", f"_sq_{c}") for c in ID_COLUMNS})
    return out.select("source_file", "line_no", *ID_COLUMNS)


def parse_order_amounts(parsed: DataFrame) -> DataFrame:
    """Quantity and price as decimal(18,4), with flags for defaulted values."""
    s1 = parsed.select("source_file", "line_no", "quantity", "price",
                       amount_text("quantity").alias("_qt"), amount_text("price").alias("_pt"))
    s2 = s1.select("*", amount_value("_qt").alias("_qv"), amount_value("_pt").alias("_pv"))
    s3 = s2.select("source_file", "line_no", "_qv", "_pv",
                   amount_ok("quantity", "_qv").alias("_qok"), amount_ok("price", "_pv").alias("_pok"))
    return s3.select(
        "source_file", "line_no",
        final_amount("_qok", "_qv").alias("quantity"), final_amount("_pok", "_pv").alias("price"),
        (~F.col("_qok")).alias("quantity_defaulted"), (~F.col("_pok")).alias("price_defaulted"),
    )


def parse_order_dates(parsed: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Order date as timestamp_ntz; unreadable dates become ``as_of``, flagged."""
    s1 = parsed.select("source_file", "line_no", "order_date", strip_ws("order_date").alias("_dt"))
    s2 = s1.select("*", date_forms("_dt").alias("_dp"))
    s3 = s2.select("source_file", "line_no", "_dp", date_ok("order_date", "_dp").alias("_dok"))
    return s3.select("source_file", "line_no", final_date("_dok", "_dp", as_of).alias("order_date"),
                     (~F.col("_dok")).alias("date_defaulted"))


def rows_missing_keys(parsed: DataFrame) -> DataFrame:
    """Parsed lines with a null id after cleaning, naming the missing ids."""
    ids = clean_order_ids(parsed)
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ID_COLUMNS]), lambda x: x.isNotNull()
    )
    return (
        ids.filter(F.col("order_id").isNull() | F.col("customer_id").isNull() | F.col("product_id").isNull())
        .select("source_file", "line_no", F.lit("missing_key").alias("reason"), missing.alias("missing"))
    )


def rejected_lines(split: DataFrame, dialects: DataFrame) -> DataFrame:
    """Every line that is over-long or lacks an id, with its file's header and what is wrong with it."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ID_COLUMNS]))
    ids = split.filter(~F.col("blank")).select(
        "feed", "source_file", "line_no", "value", "overlong", "expected_fields", "found_fields",
        *[F.col(c).alias(f"_raw_{c}") for c in ID_COLUMNS], *[remove_ws(c).alias(f"_sq_{c}") for c in ID_COLUMNS])
    found = with_computed(ids, **{c: clean_id(f"_raw_{c}", f"_sq_{c}") for c in ID_COLUMNS}) \
        .withColumn("missing", F.when(~F.col("overlong"), missing)) \
        .filter(F.col("overlong") | (F.size("missing") > 0))
    return found.join(dialects.select("source_file", F.col("header_text").alias("header")), "source_file").select(
        "feed", F.when(F.col("overlong"), "too_many_fields").otherwise("missing_key").alias("reason"),
        "source_file", "line_no", "value", "header", "expected_fields", "found_fields", "missing")


def clean_order_rows(parsed: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Typed, cleaned rows that have all three ids; nothing is deduplicated."""
    return cleaned_lines(parsed, as_of).filter("has_keys").select(*CLEAN_COLUMNS)
