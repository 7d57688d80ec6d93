"""Column-level expressions: all built-in Spark functions, no Python UDFs."""

from salesflow.functions.amounts import AMOUNT_TYPE, amount_ok, amount_text, amount_value, final_amount
from salesflow.functions.csv import DELIMITERS, split_fields, unquote
from salesflow.functions.dates import (
    date_format_class,
    file_date,
    month_label,
    month_of_text,
    date_forms,
    date_ok,
    final_date,
    stored_order_date,
)
from salesflow.functions.ids import ID_COLUMNS, MISSING_TOKENS, clean_id, is_missing
from salesflow.functions.text import basename, remove_ws, strip_ws

__all__ = [
    "AMOUNT_TYPE", "DELIMITERS", "ID_COLUMNS", "MISSING_TOKENS",
    "amount_ok", "amount_text", "amount_value", "basename", "clean_id",
    "date_format_class", "date_forms", "date_ok", "file_date", "final_amount",
    "final_date", "is_missing", "month_label", "month_of_text", "remove_ws",
    "split_fields", "stored_order_date", "strip_ws", "unquote",
]
