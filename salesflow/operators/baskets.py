"""Products that the same customers buy.

Counting pairs of products costs the square of a customer's purchases, and a wholesaler may buy nearly everything. So
pairs never become rows. Products are split into blocks, and one task counts all pairs of two blocks in a table of
fixed size, to which it adds the purchases as they arrive, one bucket of customers after another. A purchase is sent
once for every block of products, as a number of four bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.plans.joins import stage

#: Products in a block, about. A task's table holds the square of this.
BLOCK = 4096
#: Purchases in a bucket of customers, about.
BUCKET = 200_000
#: Pairs of a matrix product that take as long as one pair counted by itself.
MATRIX_GAIN = 1000
#: Customers in one matrix product.
PANEL = 512


def products_bought_together(sales: DataFrame, k: int = 5, least: int = 2, busiest: int | None = None) -> DataFrame:
    """For each product the ``k`` others that most of its customers bought too, if at least ``least`` did.

    Rows without a customer or a product are left out, and repeated purchases count once. Ties go to the smaller id.
    The ``busiest`` customers of each bucket are counted by matrix products, by default all that gain from it; the
    result is the same for any value.
    """
    bought = stage(sales.select("customer_id", "product_id").dropna().distinct(), "purchases")
    buyers = stage(bought.groupBy("product_id").agg(F.count("*").alias("buyers")).filter(F.col("buyers") >= least), "buyers")
    total = buyers.agg(F.count("*").alias("products"), F.coalesce(F.sum("buyers"), F.lit(0)).alias("purchases")).first()
    place = F.row_number().over(Window.partitionBy("block").orderBy("product_id")) - 1
    blocks = F.pmod(F.xxhash64("product_id"), F.lit(total["products"] // BLOCK + 1)).cast("int")
    products = stage(buyers.withColumn("block", blocks).withColumn("place", place), "products")
    width = (products.agg(F.max("place")).first()[0] or 0) + 1

    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(total["purchases"] // BUCKET + 1)).alias("bucket")
    customer = F.dense_rank().over(Window.partitionBy("bucket").orderBy("customer_id")) - 1
    numbered = bought.join(products, "product_id").select(bucket, "customer_id", "block", "place") \
        .select("bucket", "block", (customer * width + F.col("place")).alias("purchase"))
    baskets = stage(numbered.groupBy("bucket", "block").agg(F.sort_array(F.collect_list("purchase")).alias("purchases")), "baskets")
    a = baskets.select("bucket", F.col("block").alias("block_a"), F.col("purchases").alias("a"))
    b = baskets.select("bucket", F.col("block").alias("block_b"), F.col("purchases").alias("b"))
    met = a.join(b, "bucket").filter("block_a <= block_b").drop("bucket")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from most_shared(batches, width, k, least, busiest)

    found = met.groupBy("block_a", "block_b").applyInArrow(
        count, "block int, place int, other_block int, other_place int, customers bigint")
    others = products.select(F.col("block").alias("other_block"), F.col("place").alias("other_place"), F.col("product_id").alias("other_product_id"))
    rank = F.row_number().over(Window.partitionBy("block", "place").orderBy(F.desc("customers"), F.asc("other_product_id")))
    best = found.join(others, ["other_block", "other_place"]).withColumn("rank", rank).filter(F.col("rank") <= k)
    return best.join(products, ["block", "place"]).select(
        "product_id", "rank", "other_product_id", "customers", (F.col("customers") / F.col("buyers")).alias("share"))


def most_shared(batches: Iterator[pa.RecordBatch], width: int, k: int, least: int, busiest: int | None) -> Iterator[pa.RecordBatch]:
    """For each product of two blocks the ``k`` of the other block that share most customers with it, ties by place.

    Each row of the ``batches`` holds what the customers of one bucket bought of either block, as sorted numbers
    ``customer * width + place``.
    """
    counts, panel = np.zeros((width, width), np.int32), []
    for batch in batches:
        block_a, block_b = batch["block_a"][0].as_py(), batch["block_b"][0].as_py()
        for a, b in zip(batch["a"], batch["b"]):
            panel += add_small(counts, a.values.to_numpy(), b.values.to_numpy(), busiest)
            while len(panel) >= PANEL:
                add_panel(counts, panel[:PANEL])
                del panel[:PANEL]
    add_panel(counts, panel)
    if block_a == block_b:
        np.fill_diagonal(counts, 0)
    yield from _largest(counts, block_a, block_b, k, least)
    if block_a != block_b:
        yield from _largest(counts.T, block_b, block_a, k, least)


def add_small(counts: np.ndarray, a: np.ndarray, b: np.ndarray, busiest: int | None) -> list[tuple[np.ndarray, np.ndarray]]:
    """Count the pairs of a bucket's customers one by one, and return the places that its large customers bought."""
    width = len(counts)
    (of_a, place_a), (of_b, place_b) = np.divmod(a, width), np.divmod(b, width)
    last = max(of_a[-1], of_b[-1]) + 2
    from_a, from_b = np.searchsorted(of_a, np.arange(last)), np.searchsorted(of_b, np.arange(last))
    n_a, n_b = np.diff(from_a), np.diff(from_b)
    pairs = n_a * n_b
    large = np.flatnonzero(pairs * MATRIX_GAIN > width * width) if busiest is None else np.argsort(-pairs)[:busiest]
    n_b[large] = 0
    each = n_b[of_a]
    within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    partner = place_b[np.repeat(from_b[of_a], each) + within]
    np.add.at(counts.reshape(-1), np.repeat(place_a.astype(np.int64) * width, each) + partner, 1)
    return [(place_a[from_a[c]:from_a[c + 1]], place_b[from_b[c]:from_b[c + 1]]) for c in large]


def add_panel(counts: np.ndarray, panel: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Count the pairs of large customers, given by the places that each bought of either block."""
    if panel:
        a, b = np.zeros((2, len(panel), len(counts)), np.float32)
        for row, (place_a, place_b) in enumerate(panel):
            a[row, place_a] = b[row, place_b] = 1
        np.add(counts, a.T @ b, out=counts, casting="unsafe")


def _largest(counts: np.ndarray, block: int, other: int, k: int, least: int) -> Iterator[pa.RecordBatch]:
    width = len(counts)
    for start in range(0, width, 256):
        # Of equal counts, the smaller place makes the larger number.
        order = counts[start:start + 256].astype(np.int64) * width + np.arange(width - 1, -1, -1)
        top = np.partition(order, max(width - k, 0), axis=1)[:, -k:]
        row, at = np.nonzero(top >= max(least, 1) * width)
        customers, back = np.divmod(top[row, at], width)
        yield pa.RecordBatch.from_pydict({
            "block": np.full(len(row), block, np.int32), "place": (row + start).astype(np.int32),
            "other_block": np.full(len(row), other, np.int32), "other_place": (width - 1 - back).astype(np.int32), "customers": customers})


PRODUCTS_BOUGHT_TOGETHER_SQL = """
with bought as (
  select distinct customer_id, product_id from stored_orders where customer_id is not null and product_id is not null
), buyers as (
  select product_id, count(*) as buyers from bought group by product_id
), pairs as (
  select a.product_id, b.product_id as other_product_id, count(*) as customers
  from bought a join bought b on a.customer_id = b.customer_id and a.product_id <> b.product_id
  group by all having count(*) >= 2
), ranked as (
  select *, row_number() over (partition by product_id order by customers desc, other_product_id) as rank from pairs
)
select product_id, cast(rank as int) as rank, other_product_id, customers, customers / buyers as share
from ranked join buyers using (product_id) where rank <= 5
"""
