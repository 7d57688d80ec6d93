"""Writers for exports and landings. All writes run in parallel on executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.csv import quote_csv
from salesflow.sources.stored import ORDERS

EXPORT_HEADER = "order_id,customer_id,product_id,quantity,price,order_date"


def timestamp_text(ts: str) -> F.Column:
    """'yyyy-MM-dd HH:mm:ss', plus '.ffffff' when the fraction is not zero."""
    c = F.col(ts)
    frac = F.date_format(c, "SSSSSS")
    return F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"),
                    F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")))


def order_csv_lines(rows: DataFrame) -> DataFrame:
    """The export as text lines: the header, then one comma line per row."""
    fields = [
        quote_csv(F.col("order_id")), quote_csv(F.col("customer_id")), quote_csv(F.col("product_id")),
        F.col("quantity").cast("decimal(18,4)").cast("string"), F.col("price").cast("decimal(18,4)").cast("string"),
        timestamp_text("order_date"),
    ]
    data = rows.select(F.concat_ws(",", *fields).alias("value"))
    header = rows.sparkSession.createDataFrame([(EXPORT_HEADER,)], "value string")
    return header.union(data)


def write_order_csv(rows: DataFrame, path: str) -> str:
    """Write the export as one CSV text split into ordered parts.

    The header is the first partition of the union, so it lands alone in
    part 0; data parts follow, written in parallel. Concatenating the parts
    in name order gives the single file.
    """
    order_csv_lines(rows).write.mode("errorifexists").text(path)
    return path


def read_order_csv(spark, path: str) -> DataFrame:
    """Read an export back into typed rows (the header line dropped)."""
    schema = "order_id string, customer_id string, product_id string, quantity string, price string, order_date string"
    parsed = spark.read.schema(schema).option("multiLine", True).option("escape", '"').csv(path)
    names = EXPORT_HEADER.split(",")
    is_header = F.lit(True)
    for n in names:
        is_header = is_header & (F.col(n) == n)
    return parsed.filter(~is_header).select(
        "order_id", "customer_id", "product_id",
        F.col("quantity").cast(ORDERS["quantity"].dataType).alias("quantity"),
        F.col("price").cast(ORDERS["price"].dataType).alias("price"),
        F.col("order_date").cast("timestamp_ntz").alias("order_date"),
    )


def write_json_records(df: DataFrame, path: str) -> str:
    """One JSON object per row, nulls kept."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path
