"""Input tables and their schemas.

The landing area is described by five Parquet tables that live side by side
in one folder: ``landed_lines`` (one row per physical line of a delivered
file), ``landing_files`` (one row per object), ``task_ledger`` (completion
markers), ``stored_orders`` (the order table as left by earlier loads) and
``upload_bodies`` (files received through the upload endpoint).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANDED_LINES = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

LANDING_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

TASK_LEDGER = T.StructType([
    T.StructField("task_name", T.StringType()),
    T.StructField("completed_at", T.StringType()),
])

STORED_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("order_date", T.StringType()),
])

UPLOAD_BODIES = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("feed", T.StringType()),
    T.StructField("original_name", T.StringType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "landed_lines": LANDED_LINES,
    "landing_files": LANDING_FILES,
    "task_ledger": TASK_LEDGER,
    "stored_orders": STORED_ORDERS,
    "upload_bodies": UPLOAD_BODIES,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; columns are selected so the scan prunes the rest.

    Timestamps are read as ``timestamp_ntz`` whatever zone flag the file
    carries, since the landing tables store wall-clock times.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
