"""Checks of the order table against the deliveries that were loaded into it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.merge import VALUE_COLUMNS, last_per_key


def loaded_files(ledger: DataFrame) -> DataFrame:
    """Paths (``source_file``) that have a 'LoadData' marker."""
    prefix = "LoadData_"
    return ledger.filter(F.col("task_name").startswith(prefix)) \
        .select(F.substring("task_name", len(prefix) + 1, 2**31 - 1).alias("source_file")).distinct()


def reconcile_stored_orders(orders: DataFrame, rows: DataFrame) -> DataFrame:
    """Orders that are lost, altered or unexplained in the typed order table.

    ``rows`` are the cleaned rows of all loaded files, with ``date_defaulted``. The last row of an order is
    what the table should hold: an order without a stored row is 'missing', one without a delivered row is
    'unexplained', and one with other values is 'changed', with the names of the columns that differ. A date
    that was replaced by the run time isn't compared.
    """
    expected = last_per_key(rows, ["order_id"], [*VALUE_COLUMNS, "date_defaulted"]).alias("e")
    both = expected.join(orders.withColumn("stored", F.lit(True)).alias("s"), "order_id", "full_outer")

    def differs(name: str):
        other = ~F.col(f"e.{name}").eqNullSafe(F.col(f"s.{name}"))
        return other & ~F.col("date_defaulted") if name == "order_date" else other

    names = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in VALUE_COLUMNS]))
    issue = F.when(F.col("stored").isNull(), "missing").when(F.col("source_file").isNull(), "unexplained") \
        .when(F.size(names) > 0, "changed")
    return both.select("order_id", issue.alias("issue"), names.alias("names"), "source_file", "line_no") \
        .filter("issue is not null") \
        .select("order_id", "issue", F.when(F.col("issue") == "changed", F.col("names")).alias("differs"),
                "source_file", "line_no")
