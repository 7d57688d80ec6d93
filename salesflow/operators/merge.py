"""Keyed merge of cleaned rows into the order table.

Rows apply in delivery order (file name, path, line), so the last row for an
order id wins. Every per-order step is an aggregation keyed on order_id,
computed partially on each partition before the shuffle, so an order id that
repeats millions of times collapses to one row per partition. The stored
table is joined only through its key column, and the batch side is broadcast
when its measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.plans.joins import broadcast_if_small, stage
from salesflow.sources.landing import delivery_order
from salesflow.sources.stored import ORDER_COLUMNS

VALUE_COLUMNS = ["customer_id", "product_id", "quantity", "price", "order_date"]


def last_per_key(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the last row in delivery order: its values, source_file and line_no."""
    packed = rows.select(*keys, F.struct(delivery_order().alias("k"), *values).alias("r"))
    return packed.groupBy(*keys).agg(F.max("r").alias("r")).select(
        *keys, *[F.col(f"r.{c}").alias(c) for c in values],
        F.col("r.k.path").alias("source_file"), F.col("r.k.line_no").alias("line_no"))


def dedup_last_wins(rows: DataFrame) -> DataFrame:
    """One row per order_id: the last in delivery order, whatever its values."""
    return last_per_key(rows, ["order_id"], VALUE_COLUMNS)


def upsert_orders(orders: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows whose id is not in the batch, plus every batch row.

    Batch values replace stored ones entirely, defaults included; nothing is
    deleted. Only the batch's ids meet the stored table, broadcast when small.
    """
    batch = stage(batch.select(*ORDER_COLUMNS), "batch")
    ids = broadcast_if_small(batch.select("order_id"))
    kept = orders.select(*ORDER_COLUMNS).join(ids, "order_id", "left_anti")
    return kept.unionByName(batch)


def existing_ids(orders: DataFrame, ids: DataFrame) -> DataFrame:
    """The ids of ``ids`` (distinct) that the order table already holds.

    An inner join from the table's key column to the (broadcast when small)
    id list, so the table is scanned once and never shuffled for a small batch.
    """
    small = broadcast_if_small(ids.select("order_id"))
    return orders.select("order_id").join(small, "order_id").select("order_id", F.lit(True).alias("stored"))


def later_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Of ``rows`` (one per order), those that come after the row that ``table`` holds for the order, in delivery order.

    Both name the line that each order comes from. ``rows`` are read twice, so give stored ones.
    """
    held = table.join(broadcast_if_small(rows.select("order_id")), "order_id", "left_semi") \
        .select("order_id", delivery_order().alias("held"))
    return rows.join(held, "order_id", "left").filter(F.col("held").isNull() | (delivery_order() > F.col("held"))).drop("held")


def _batch_keys(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(F.min("k").alias("first_k"), F.max("k").alias("last_k"))


def upsert_audit_log(orders: DataFrame, rows: DataFrame) -> DataFrame:
    """Every applied batch row with op 'insert' or 'update', before dedup.

    'insert' marks the first row, in delivery order, of an id the table did
    not hold; every other row, even an identical repeat, is an 'update'.
    Column ``final`` tells whether the row is its id's last (winning) row.
    ``rows`` are read twice, so give stored ones.
    """
    keyed = rows.withColumn("k", delivery_order())
    keys = stage(_batch_keys(keyed), "batch-keys")
    info = keys.join(existing_ids(orders, keys), "order_id", "left")
    joined = keyed.join(info, "order_id")
    op = F.when(~F.coalesce(F.col("stored"), F.lit(False)) & (F.col("k") == F.col("first_k")), "insert") \
        .otherwise("update")
    return joined.select(
        "source_file", "line_no", "order_id", op.alias("op"), *VALUE_COLUMNS,
        (F.col("k") == F.col("last_k")).alias("final"),
    )


def upsert_change_summary(audit: DataFrame) -> DataFrame:
    """Per file: rows that inserted, rows that updated, rows that stay winners."""
    return audit.groupBy("source_file").agg(
        F.count_if(F.col("op") == "insert").alias("inserted"),
        F.count_if(F.col("op") == "update").alias("updated"),
        F.count_if("final").alias("final_rows"),
    )


def conflicting_order_versions(rows: DataFrame) -> DataFrame:
    """Order ids delivered with at least two different value tuples.

    Two partial aggregations: first per (id, values), then per id, so a
    repeated id never gathers its rows in one place.
    """
    keyed = rows.withColumn("k", delivery_order())
    per_version = keyed.groupBy("order_id", *VALUE_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.min("k").alias("mn"), F.max("k").alias("mx")
    )
    per_order = per_version.groupBy("order_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"),
        F.min("mn").alias("mn"), F.max("mx").alias("mx"),
    )
    return per_order.filter(F.col("versions") >= 2).select(
        "order_id", F.col("rows").cast("bigint").alias("rows"), F.col("versions").cast("bigint").alias("versions"),
        F.col("mn.path").alias("first_file"), F.col("mx.path").alias("last_file"),
    )
