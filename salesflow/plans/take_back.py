"""Taking one loaded delivery back out of the order table.

Every load keeps its applied rows and the orders they replaced. The orders that
a faulty file touched are worked out anew from those rows alone: the last row
that another file brought wins, else the values from before the first load that
touched the order; an order that only this file brought disappears. Nothing else
of the order table is read or written, so taking a file back costs what loading
it cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.merge import VALUE_COLUMNS
from salesflow.plans.ingest import Warehouse
from salesflow.plans.joins import broadcast_if_small, stage
from salesflow.sources.landing import delivery_order
from salesflow.sources.stored import ORDER_COLUMNS


def most_applied_file(audit: DataFrame) -> str | None:
    """The file with the most applied rows; ties go to the smaller name."""
    row = audit.groupBy("source_file").count().orderBy(F.desc("count"), "source_file").first()
    return row and row["source_file"]


def take_back_file(spark: SparkSession, wh: Warehouse, source_file: str) -> int:
    """Undo a loaded file; returns the new order table version.

    The file stays marked as loaded, so the next ingest doesn't bring it back. A correction comes under a new
    name. A file that was never loaded, or was taken back before, changes nothing.
    """
    commits = wh.orders.commits()
    runs = commits.select(F.get_json_object("meta", "$.run_id").alias("run_id"), "version").dropna()
    undone = commits.select(F.get_json_object("meta", "$.taken_back").alias("source_file")).dropna().distinct()
    applied = wh.recorded("audit").join(runs, "run_id")
    touched = stage(applied.filter(F.col("source_file") == source_file).select("order_id").distinct(), "touched")
    ids = broadcast_if_small(touched)

    rows = applied.join(ids, "order_id", "left_semi")
    first = rows.groupBy("order_id").agg(F.min("version").alias("version"))
    start = wh.recorded("replaced").join(runs, "run_id").join(ids, "order_id", "left_semi") \
        .join(first, ["order_id", "version"]).select("order_id", F.struct(*VALUE_COLUMNS).alias("start"))
    valid = rows.filter(F.col("source_file") != source_file).join(undone, "source_file", "left_anti")
    place = F.struct("version", delivery_order())
    last = valid.groupBy("order_id").agg(F.max_by(F.struct(*VALUE_COLUMNS), place).alias("last"))

    now = stage(touched.join(last, "order_id", "left").join(start, "order_id", "left")
                .select("order_id", F.coalesce("last", "start").alias("values")), "restored")
    kept = now.filter("values is not null").select("order_id", "values.*").select(*ORDER_COLUMNS)
    return wh.orders.upsert(kept, {"taken_back": source_file}, gone=now.filter("values is null"))
