"""The stored order table, read with its fixed typed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.functions.amounts import AMOUNT_TYPE
from salesflow.functions.dates import stored_order_date

# Schema of the order table: ids as text, exact amounts, naive timestamps.
ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.DecimalType(18, 4)),
    T.StructField("price", T.DecimalType(18, 4)),
    T.StructField("order_date", T.TimestampNTZType()),
])

ORDER_COLUMNS = [f.name for f in ORDERS.fields]


def typed_order_table(stored: DataFrame) -> DataFrame:
    """Stored rows with decimal amounts (half away from zero) and parsed dates.

    Date text that is not 'yyyy-MM-dd[ HH:mm:ss[.ffffff]]' or names no real
    date reads as null; amounts that do not fit decimal(18,4) read as null.
    """
    return stored.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("quantity").try_cast(AMOUNT_TYPE).alias("quantity"),
        F.col("price").try_cast(AMOUNT_TYPE).alias("price"),
        stored_order_date("order_date").alias("order_date"),
    )


# SQL (DuckDB dialect) for the typed read of the stored table.
TYPED_ORDER_TABLE_SQL = """
SELECT order_id, customer_id, product_id,
       TRY_CAST(quantity AS DECIMAL(18,4)) AS quantity, TRY_CAST(price AS DECIMAL(18,4)) AS price,
       CASE WHEN regexp_full_match(order_date,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?')
            THEN try_cast(order_date AS TIMESTAMP) END AS order_date
FROM stored_orders
"""
