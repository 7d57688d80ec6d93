"""Approximate reports for very large order tables, each in one scan.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are merged across partitions, so memory per task is fixed whatever
the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.reports import sales_view, total

# Relative standard deviation of the distinct-count sketch (about 1 %).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.25, 0.5, 0.75, 0.95]


def approx_distinct_customers_by_month(sales: DataFrame) -> DataFrame:
    """Estimated distinct customers and exact order count per month."""
    v = sales_view(sales)
    return v.groupBy("month").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers"),
        F.count(F.lit(1)).alias("orders"),
    )


def approx_top_products_by_quantity(sales: DataFrame, k: int = 20, share: float = 0.01) -> DataFrame:
    """The k products with the most units, and every other one above ``share`` of all units moved.

    Per-product totals are summed partially on every partition, so the shuffle
    carries one row per product and partition; the totals are exact, which
    bounds the error of every estimate at zero. Fewer than ``1 / share``
    products can be above the share, so the ranking sorts a bounded number of rows.
    """
    v = sales_view(sales)
    moved = v.select(F.sum(F.abs("quantity"))).scalar()
    totals = v.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(total("quantity").alias("estimate"))
    order = [F.desc("estimate"), F.asc("product_id")]
    top = totals.filter(F.col("estimate").isNotNull()).orderBy(*order).limit(max(k, int(1 / share)))
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product_id", "estimate")
    return ranked.filter((F.col("rank") <= k) | (F.col("estimate") > share * moved))


def approx_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Quartiles and 95th percentile of order revenue per month (values that occur)."""
    v = sales_view(sales).filter(F.col("month").isNotNull() & F.col("revenue").isNotNull())
    q = F.percentile_approx("revenue", QUANTILES, QUANTILE_ACCURACY)
    agg = v.groupBy("month").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return agg.select(
        "month", "orders",
        *[F.col("q")[i].cast("double").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
    )
