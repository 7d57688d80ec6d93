"""Dashboard reports over the order table.

Each report is a keyed aggregation, partial on every partition before the
shuffle, so skewed keys (one large customer) cost no more than others.
Top-k reports sort only the k best rows per partition
(``TakeOrderedAndProject``); the monthly series joins a calendar of at most
one row per month between the first and last order month. The functions take
either the stored table (double amounts, date text) or a typed order table
(decimal amounts, timestamps).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.functions.dates import month_label, month_of_text, stored_order_date
from salesflow.plans.joins import stage

# Section numbers, titles and the report each section holds, in dashboard order.
SECTIONS = [
    (1, "Top 5 Customers by Revenue"),
    (2, "Top 5 Best-Selling Products by Quantity"),
    (3, "Top 5 Products by Revenue"),
    (4, "Top 5 Customers by Quantity Purchased"),
    (5, "Monthly Revenue"),
]

# Key and measure column names of each section's report, as the endpoints return them.
SECTION_COLUMNS = {
    1: ("customer_id", "total_revenue"),
    2: ("product_id", "total_quantity_sold"),
    3: ("product_id", "total_revenue"),
    4: ("customer_id", "total_quantity_purchased"),
    5: ("month", "total_revenue"),
}


def revenue(df: DataFrame) -> Column:
    """Unit price times quantity, unrounded, as a double."""
    return (F.col("price") * F.col("quantity")).cast("double")


def month(df: DataFrame) -> Column:
    """'yyyy-MM' of the order date: parsed from text, or formatted from a timestamp."""
    if isinstance(df.schema["order_date"].dataType, T.StringType):
        return month_of_text("order_date")
    return month_label("order_date")


def total(value: str) -> Column:
    """Sum of a double column that doesn't depend on row order, so equal totals tie; null without values.

    Values below 1e18 are added as decimals. Larger ones, for which ten places mean nothing, are added as
    doubles.
    """
    small = F.abs(F.col(value)) < 1e18
    exact = F.sum(F.when(small, F.col(value).cast("decimal(28,10)"))).cast("double")
    large = F.sum(F.when(~small, F.col(value)))
    return F.when(exact.isNull(), large).when(large.isNull(), exact).otherwise(exact + large)


def sales_view(df: DataFrame) -> DataFrame:
    """The columns every report needs: ids, quantity (double), revenue, month."""
    return df.select(
        "order_id", "customer_id", "product_id",
        F.col("quantity").cast("double").alias("quantity"),
        revenue(df).alias("revenue"),
        month(df).alias("month"),
    )


def order_line_revenue(sales: DataFrame) -> DataFrame:
    return sales.select("order_id", revenue(sales).alias("revenue"))


def _ranked(df: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    order = [F.desc_nulls_last(measure), F.asc_nulls_first(key)]
    top = df.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, measure)


def top_by(sales: DataFrame, key: str, measure: str, value: str, k: int = 5) -> DataFrame:
    """The k groups of ``key`` with the largest sum of ``value``, ranked 1..k.

    Null totals rank below every number; ties go to the smaller key, null first.
    """
    v = sales_view(sales)
    totals = v.groupBy(key).agg(total(value).alias(measure))
    return _ranked(totals, key, measure, k)


def top_customers_by_revenue(sales: DataFrame, k: int = 5) -> DataFrame:
    return top_by(sales, "customer_id", "total_revenue", "revenue", k)


def top_products_by_quantity(sales: DataFrame, k: int = 5) -> DataFrame:
    return top_by(sales, "product_id", "total_quantity_sold", "quantity", k)


def top_products_by_revenue(sales: DataFrame, k: int = 5) -> DataFrame:
    return top_by(sales, "product_id", "total_revenue", "revenue", k)


def top_customers_by_quantity(sales: DataFrame, k: int = 5) -> DataFrame:
    return top_by(sales, "customer_id", "total_quantity_purchased", "quantity", k)


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per month; rows without a readable date form one null month."""
    return sales_view(sales).groupBy("month").agg(total("revenue").alias("total_revenue"))


def fill_months(monthly: DataFrame) -> DataFrame:
    """Every month from the first to the last non-null month, missing ones as 0.

    The calendar has one row per month in that range, bounded by the
    calendar itself rather than by the data, and joins the monthly totals.
    """
    m = monthly.filter(F.col("month").isNotNull())
    bounds = m.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).filter(F.col("lo").isNotNull())
    start = F.to_date(F.concat(F.col("lo"), F.lit("-01")))
    end = F.to_date(F.concat(F.col("hi"), F.lit("-01")))
    calendar = bounds.select(
        F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("d")
    ).select(F.date_format("d", "yyyy-MM").alias("month"))
    return calendar.join(m, "month", "left").select(
        "month", F.coalesce(F.col("total_revenue"), F.lit(0.0)).alias("total_revenue")
    )


def monthly_revenue_filled(sales: DataFrame) -> DataFrame:
    return fill_months(monthly_revenue(sales))


def monthly_revenue_running_total(sales: DataFrame) -> DataFrame:
    """Filled series with cumulative revenue; the window spans the bounded calendar."""
    filled = monthly_revenue_filled(sales)
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("month", "total_revenue", F.sum("total_revenue").over(w).alias("running_total"))


def month_over_month_revenue_change(sales: DataFrame) -> DataFrame:
    """Filled series with the previous month's total, the change and its ratio."""
    filled = monthly_revenue_filled(sales)
    prev = F.lag("total_revenue").over(Window.orderBy("month"))
    out = filled.select("month", "total_revenue", prev.alias("previous"))
    change = F.col("total_revenue") - F.col("previous")
    ratio = F.when(F.col("previous") != 0, change / F.col("previous"))
    return out.select("month", "total_revenue", "previous", change.alias("change"), ratio.alias("ratio"))


def report_bundle(sales: DataFrame, k: int = 5) -> DataFrame:
    """All five dashboard reports in one table: section, title, rank, key, value.

    One scan: a grouping-sets aggregation computes customer, product and
    month totals together. They are written once, and each section reads its own.
    """
    v = sales_view(sales)
    agg = v.groupingSets([["customer_id"], ["product_id"], ["month"]], "customer_id", "product_id", "month").agg(
        total("revenue").alias("rev"), total("quantity").alias("qty"), F.grouping_id().alias("gid")
    )
    agg = stage(agg, "report-totals")
    # grouping_id bits follow (customer_id, product_id, month): a set keeps its own column.
    customers = agg.filter(F.col("gid") == 3).select("customer_id", "rev", "qty")
    products = agg.filter(F.col("gid") == 5).select("product_id", "rev", "qty")
    months = agg.filter(F.col("gid") == 6).select("month", F.col("rev").alias("total_revenue"))

    def section(n: int, df: DataFrame, key: str, measure: str) -> DataFrame:
        ranked = _ranked(df.select(key, F.col(measure).alias("value")), key, "value", k)
        return ranked.select(F.lit(n).alias("section"), F.lit(SECTIONS[n - 1][1]).alias("title"),
                             "rank", F.col(key).cast("string").alias("key"), "value")

    filled = fill_months(months)
    monthly = filled.select(
        F.lit(5).alias("section"), F.lit(SECTIONS[4][1]).alias("title"),
        F.row_number().over(Window.orderBy("month")).cast("int").alias("rank"),
        F.col("month").alias("key"), F.col("total_revenue").alias("value"),
    )
    parts = [
        section(1, customers, "customer_id", "rev"),
        section(2, products, "product_id", "qty"),
        section(3, products, "product_id", "rev"),
        section(4, customers, "customer_id", "qty"),
        monthly,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("section").cast("int"), "title", F.col("rank").cast("int"), "key",
                      F.col("value").cast("double"))


def report_json_records(bundle: DataFrame) -> DataFrame:
    """Each bundle row as the JSON object its report endpoint returns."""
    opts = {"ignoreNullFields": "false"}
    json = None
    for n, (key, measure) in SECTION_COLUMNS.items():
        obj = F.to_json(F.struct(F.col("key").alias(key), F.col("value").alias(measure)), opts)
        json = F.when(F.col("section") == n, obj) if json is None else json.when(F.col("section") == n, obj)
    return bundle.select("section", "rank", json.alias("json"))


def rank_ranges(totals: DataFrame, total_revenue: str, key: str, rows: int = 20) -> Column:
    """The number of a row's range in descending order of total, then key.

    Ranges are bounded by rows of the table itself, picked by a hash of their key: a few for each shuffle
    partition. A row's range follows from its own values, however the table is partitioned.
    """
    n = int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = totals.filter(F.col(total_revenue).isNotNull() & F.col(key).isNotNull())
    picked = known.orderBy(F.xxhash64(key), key).select(total_revenue, key).limit(rows * n).collect()
    bounds = sorted(picked, key=lambda r: (-r[0], r[1].encode()))[rows - 1::rows]
    if not bounds:
        return F.lit(0)
    above = F.array(*(F.struct(F.lit(b[0]).alias("t"), F.lit(b[1]).alias("k")) for b in bounds))
    before = F.filter(above, lambda b: F.col(total_revenue).isNull() | (b["t"] > F.col(total_revenue))
                      | ((b["t"] == F.col(total_revenue)) & (b["k"] < F.col(key))))
    return F.size(before)


def customer_revenue_share(sales: DataFrame) -> DataFrame:
    """Each customer's share of all revenue and the cumulative share by rank.

    Shares are summed within ranges of the ranking; each range then adds the sums of those before it, a
    table of one row per range.
    """
    totals = sales_view(sales).groupBy("customer_id").agg(total("revenue").alias("total_revenue"))
    grand = totals.select(F.sum("total_revenue")).scalar()
    shares = totals.select("customer_id", "total_revenue",
                           F.when(grand != 0, F.col("total_revenue") / grand).alias("share"))
    shares = shares.withColumn("range", rank_ranges(totals, "total_revenue", "customer_id"))
    upto = Window.partitionBy("range").orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("customer_id"))
    local = F.sum("share").over(upto.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = shares.groupBy("range").agg(F.sum("share").alias("sum"))
    starts = sums.select("range", F.coalesce(F.sum("sum").over(earlier), F.lit(0.0)).alias("start"))
    return shares.withColumn("local", local).join(starts, "range").select(
        "customer_id", "total_revenue", "share",
        F.when(F.col("share").isNotNull(), F.col("start") + F.col("local")).alias("cumulative_share"))


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """How many of the customers won in each month buy again in later months, and what they spend."""
    rows = sales_view(sales).filter("month is not null and customer_id is not null")
    active = rows.groupBy("customer_id", "month").agg(total("revenue").alias("revenue"))
    first = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    cells = first.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers"), total("revenue").alias("revenue"))
    # Everyone in a cohort buys in its own month, so that month's count is the cohort's size.
    size = F.max(F.when(F.col("cohort") == F.col("month"), F.col("customers"))).over(Window.partitionBy("cohort"))
    start, end = (F.to_date(F.concat(F.col(c), F.lit("-01"))) for c in ("cohort", "month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort", "month", F.round(F.months_between(end, start)).cast("int").alias("months_since"), "customers",
        "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue")


def customer_monthly_revenue(sales: DataFrame) -> DataFrame:
    v = sales_view(sales)
    return v.groupBy("customer_id", "month").agg(
        total("revenue").alias("revenue"), total("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("orders"),
    )


def product_monthly_quantity(sales: DataFrame) -> DataFrame:
    """Units, revenue and distinct buyers per product and month (two partial aggregations)."""
    v = sales_view(sales)
    per_customer = v.groupBy("product_id", "month", "customer_id").agg(
        F.sum("quantity").alias("q"), F.sum("revenue").alias("r")
    )
    return per_customer.groupBy("product_id", "month").agg(
        F.sum("q").alias("quantity"), F.sum("r").alias("revenue"),
        F.count("customer_id").alias("customers"),
    )


def top_customers_per_month(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k best customers by revenue within each month.

    The rank filter lets Spark keep only k rows per month on each partition
    before the shuffle (``WindowGroupLimit``).
    """
    per = customer_monthly_revenue(sales).filter(F.col("month").isNotNull())
    w = Window.partitionBy("month").orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("customer_id"))
    ranked = per.select("month", F.row_number().over(w).cast("int").alias("rank"), "customer_id", "revenue")
    return ranked.filter(F.col("rank") <= k)


def nonpositive_amount_orders(sales: DataFrame) -> DataFrame:
    q, p = F.col("quantity"), F.col("price")
    issue = (
        F.when(q.isNull(), "missing_quantity").when(p.isNull(), "missing_price")
        .when(q < 0, "negative_quantity").when(p < 0, "negative_price")
        .when(q == 0, "zero_quantity").when(p == 0, "zero_price")
    )
    return sales.select(
        "order_id", "customer_id", "product_id", q.cast("double").alias("quantity"),
        p.cast("double").alias("price"), issue.alias("issue"),
    ).filter(F.col("issue").isNotNull())


def suspect_prices(orders: DataFrame, times: int = 10) -> DataFrame:
    """Orders priced ``times`` above or below their product's median price, as misread decimal marks make them.

    ``orders`` is the typed table. Prices are compared as whole numbers of their last decimal place.
    """
    units = (F.col("price") * 10_000).cast("bigint")
    priced = orders.filter((F.col("price") > 0) & F.col("product_id").isNotNull()).select("order_id", "product_id", "price", units.alias("units"))
    # Each task sends the distinct prices of a product with their counts, not its orders.
    usual = priced.groupBy("product_id").agg(F.median("units").alias("usual"))
    far = priced.join(usual, "product_id").filter((F.col("units") >= times * F.col("usual")) | (times * F.col("units") <= F.col("usual")))
    return far.select("order_id", "product_id", "price", (F.col("usual") / 10_000).alias("usual_price"), (F.col("units") / F.col("usual")).alias("factor"))


def customer_first_last_order(typed: DataFrame, sales: DataFrame | None = None) -> DataFrame:
    """First and last order date, order count and revenue per customer.

    Dates come from the typed table; revenue from ``sales`` amounts when
    given (the stored doubles), else from the typed decimals.
    """
    src = typed if sales is None else sales.select(
        "customer_id", "quantity", "price", typed_date_of(sales).alias("order_date")
    )
    return src.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("orders"), F.sum(revenue(src)).alias("revenue"),
    )


def typed_date_of(sales: DataFrame) -> Column:
    """The order date as a timestamp, read as the typed table reads it."""
    if isinstance(sales.schema["order_date"].dataType, T.StringType):
        return stored_order_date("order_date")
    return F.col("order_date")


def product_customer_reach(sales: DataFrame) -> DataFrame:
    """Distinct buyers per product and their share of all buyers."""
    per = sales.filter(F.col("product_id").isNotNull()).groupBy("product_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    all_customers = sales.select(F.count_distinct("customer_id")).scalar()
    out = per.groupBy("product_id").agg(F.count("customer_id").alias("customers"), F.sum("n").alias("orders"))
    return out.select(
        "product_id", "customers", F.col("orders").cast("bigint").alias("orders"),
        F.try_divide(F.col("customers").cast("double"), all_customers.cast("double")).alias("reach"),
    )


def insight_digest(bundle: DataFrame) -> DataFrame:
    """A short prose summary per report section, the digest shown on the dashboard.

    The top-5 sections list their ranked keys and totals; the monthly section
    names its span, best and worst month and the total. Each section has at
    most one row per rank or calendar month, so gathering a section is bounded.
    """
    rows = F.array_sort(F.collect_list(F.struct("rank", "key", "value")))
    ranked = F.array_join(F.transform(rows, lambda r: F.format_string(
        "%d. %s (%,.2f)", r["rank"], F.coalesce(r["key"], F.lit("unknown")), r["value"])), "; ")
    agg = bundle.groupBy("section", "title").agg(
        ranked.alias("ranked"),
        F.min("key").alias("first_month"), F.max("key").alias("last_month"),
        F.max_by("key", "value").alias("best"), F.min_by("key", "value").alias("worst"),
        F.sum("value").alias("total"),
    )
    monthly = F.format_string(
        "Revenue from %s to %s totals %,.2f; the best month is %s and the weakest is %s.",
        "first_month", "last_month", "total", "best", "worst")
    summary = F.when(F.col("section") == 5, monthly).otherwise(
        F.concat(F.col("title"), F.lit(": "), F.col("ranked"), F.lit(".")))
    return agg.select(F.col("section").cast("int"), "title", summary.alias("summary"))


# SQL (DuckDB dialect) stating what the
# stored-table reports return; tests compare each report with it.
_MONTH_SQL = (
    "CASE WHEN regexp_full_match(order_date, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?') "
    "AND try_strptime(substr(order_date, 1, 10), '%Y-%m-%d') IS NOT NULL "
    "THEN substr(order_date, 1, 7) END"
)

_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY {m} DESC NULLS LAST, {k} ASC NULLS FIRST) AS INTEGER) AS rank,
       {k}, {m}
FROM (SELECT {k}, CAST(SUM({v}) AS DOUBLE) AS {m} FROM stored_orders GROUP BY {k})
QUALIFY rank <= 5
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = _TOP_SQL.format(k="customer_id", m="total_revenue", v="price * quantity")
TOP_PRODUCTS_BY_QUANTITY_SQL = _TOP_SQL.format(k="product_id", m="total_quantity_sold", v="quantity")
TOP_PRODUCTS_BY_REVENUE_SQL = _TOP_SQL.format(k="product_id", m="total_revenue", v="price * quantity")
TOP_CUSTOMERS_BY_QUANTITY_SQL = _TOP_SQL.format(k="customer_id", m="total_quantity_purchased", v="quantity")

ORDER_LINE_REVENUE_SQL = "SELECT order_id, price * quantity AS revenue FROM stored_orders"

MONTHLY_REVENUE_SQL = f"""
SELECT {_MONTH_SQL} AS month, SUM(price * quantity) AS total_revenue FROM stored_orders GROUP BY 1
"""

MONTHLY_REVENUE_FILLED_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL}),
     b AS (SELECT min(month) AS lo, max(month) AS hi FROM m WHERE month IS NOT NULL),
     cal AS (SELECT strftime(unnest(generate_series(CAST(lo || '-01' AS DATE), CAST(hi || '-01' AS DATE),
                                                    INTERVAL 1 MONTH)), '%Y-%m') AS month FROM b)
SELECT cal.month, coalesce(m.total_revenue, 0.0) AS total_revenue
FROM cal LEFT JOIN m ON m.month = cal.month
"""

MONTHLY_REVENUE_RUNNING_TOTAL_SQL = f"""
SELECT month, total_revenue,
       SUM(total_revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM ({MONTHLY_REVENUE_FILLED_SQL})
"""

MONTH_OVER_MONTH_REVENUE_CHANGE_SQL = f"""
SELECT month, total_revenue, previous, total_revenue - previous AS change,
       CASE WHEN previous <> 0 THEN (total_revenue - previous) / previous END AS ratio
FROM (SELECT month, total_revenue, lag(total_revenue) OVER (ORDER BY month) AS previous
      FROM ({MONTHLY_REVENUE_FILLED_SQL}))
"""

CUSTOMER_MONTHLY_REVENUE_SQL = f"""
SELECT customer_id, {_MONTH_SQL} AS month, SUM(price * quantity) AS revenue, SUM(quantity) AS quantity,
       COUNT(*) AS orders
FROM stored_orders GROUP BY 1, 2
"""

PRODUCT_MONTHLY_QUANTITY_SQL = f"""
SELECT product_id, {_MONTH_SQL} AS month, SUM(quantity) AS quantity, SUM(price * quantity) AS revenue,
       COUNT(DISTINCT customer_id) AS customers
FROM stored_orders GROUP BY 1, 2
"""

TOP_CUSTOMERS_PER_MONTH_SQL = f"""
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST,
                                       customer_id ASC NULLS FIRST) AS INTEGER) AS rank,
       customer_id, revenue
FROM ({CUSTOMER_MONTHLY_REVENUE_SQL}) WHERE month IS NOT NULL
QUALIFY rank <= 5
"""

NONPOSITIVE_AMOUNT_ORDERS_SQL = """
SELECT order_id, customer_id, product_id, quantity, price,
       CASE WHEN quantity IS NULL THEN 'missing_quantity' WHEN price IS NULL THEN 'missing_price'
            WHEN quantity < 0 THEN 'negative_quantity' WHEN price < 0 THEN 'negative_price'
            WHEN quantity = 0 THEN 'zero_quantity' ELSE 'zero_price' END AS issue
FROM stored_orders
WHERE quantity IS NULL OR price IS NULL OR quantity <= 0 OR price <= 0
"""

SUSPECT_PRICES_SQL = """
WITH p AS (SELECT order_id, product_id, CAST(price AS DECIMAL(18,4)) AS price FROM stored_orders
           WHERE product_id IS NOT NULL AND CAST(price AS DECIMAL(18,4)) > 0),
     u AS (SELECT product_id, median(CAST(price * 10000 AS DOUBLE)) AS usual FROM p GROUP BY 1)
SELECT order_id, product_id, price, usual / 10000 AS usual_price, CAST(price * 10000 AS DOUBLE) / usual AS factor
FROM p JOIN u USING (product_id) WHERE price * 10000 >= 10 * usual OR price * 100000 <= usual
"""

TYPED_DATE_SQL = (
    "CASE WHEN regexp_full_match(order_date, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?') "
    "THEN try_cast(order_date AS TIMESTAMP) END"
)

CUSTOMER_FIRST_LAST_ORDER_SQL = f"""
SELECT customer_id, min({TYPED_DATE_SQL}) AS first_order, max({TYPED_DATE_SQL}) AS last_order,
       COUNT(*) AS orders, SUM(price * quantity) AS revenue
FROM stored_orders GROUP BY customer_id
"""

PRODUCT_CUSTOMER_REACH_SQL = """
SELECT product_id, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS orders,
       COUNT(DISTINCT customer_id) / (SELECT NULLIF(COUNT(DISTINCT customer_id), 0) FROM stored_orders) AS reach
FROM stored_orders WHERE product_id IS NOT NULL GROUP BY product_id
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH r AS (SELECT customer_id, {_MONTH_SQL} AS month, price * quantity AS revenue FROM stored_orders),
     f AS (SELECT customer_id, min(month) AS cohort FROM r WHERE month IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1),
     n AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort, month,
       CAST(date_diff('month', CAST(cohort || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS INTEGER) AS months_since,
       COUNT(DISTINCT customer_id) AS customers, any_value(cohort_size) AS cohort_size,
       COUNT(DISTINCT customer_id) / any_value(cohort_size) AS retention, SUM(revenue) AS revenue
FROM r JOIN f USING (customer_id) JOIN n USING (cohort) WHERE month IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_REVENUE_SHARE_SQL = """
WITH t AS (SELECT customer_id, CAST(SUM(CAST(price * quantity AS DECIMAL(28,10))) AS DOUBLE) AS total_revenue
           FROM stored_orders GROUP BY customer_id),
     g AS (SELECT SUM(total_revenue) AS grand FROM t),
     s AS (SELECT customer_id, total_revenue,
                  CASE WHEN grand <> 0 THEN total_revenue / grand END AS share FROM t, g)
SELECT customer_id, total_revenue, share,
       CASE WHEN share IS NOT NULL THEN
         SUM(share) OVER (ORDER BY total_revenue DESC NULLS LAST, customer_id ASC NULLS FIRST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cumulative_share
FROM s
"""
