"""Products bought together against plain Python."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from salesflow.operators import baskets


def plain_lists(rows, k=5):
    owned, buyers = defaultdict(set), defaultdict(set)
    for customer, product in rows:
        if customer is not None and product is not None:
            owned[customer].add(product)
            buyers[product].add(customer)
    pairs = Counter(pair for products in owned.values() for pair in permutations(products, 2))
    others = defaultdict(list)
    for (a, b), n in pairs.items():
        if n >= 2:
            others[a].append((-n, b))
    return {(a, i + 1, b, -n, -n / len(buyers[a])) for a, found in others.items() for i, (n, b) in enumerate(sorted(found)[:k])}


@pytest.mark.parametrize("busiest", [0, 1, 3, 10])
def test_large_customers_count_without_pairs(spark, busiest):
    # Invented purchases: four customers buy most products, the others a few; some ids are missing or empty.
    r = random.Random(busiest)
    rows = [(f"big{c}", f"p{p}") for c in range(4) for p in range(60) if r.random() < 0.8]
    rows += [(f"c{r.randrange(40)}", f"p{min(r.randrange(90), r.randrange(90))}") for _ in range(250)]
    rows += [(None, "p1"), ("c1", None), ("", "p1"), ("", ""), ("c1", ""), rows[0], rows[-1]]
    sales = spark.createDataFrame(rows, "customer_id string, product_id string")
    got = [tuple(x) for x in baskets.products_bought_together(sales, busiest=busiest).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_lists(rows)


@pytest.mark.parametrize("busiest", [None, 2])
def test_pairs_are_counted_by_blocks_of_products_and_buckets_of_customers(spark, monkeypatch, busiest):
    monkeypatch.setattr(baskets, "BLOCK", 30)
    monkeypatch.setattr(baskets, "BUCKET", 200)
    # Invented purchases: twenty customers buy most products, the others a few.
    r = random.Random(7)
    rows = [(f"big{c}", f"p{p}") for c in range(20) for p in range(100) if r.random() < 0.7]
    rows += [(f"c{r.randrange(200)}", f"p{min(r.randrange(120), r.randrange(120))}") for _ in range(900)]
    sales = spark.createDataFrame(rows, "customer_id string, product_id string")
    got = [tuple(x) for x in baskets.products_bought_together(sales, busiest=busiest).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_lists(rows)


def test_no_purchases(spark):
    assert baskets.products_bought_together(spark.createDataFrame([], "customer_id string, product_id string")).count() == 0
