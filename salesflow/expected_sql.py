"""SQL (DuckDB dialect) per query, gathered from the query modules.

Each statement reads the input tables as views under their own names and
states what the query returns; tests compare the Spark job with it.
"""

from salesflow.operators import baskets, ledger, profiles, reports
from salesflow.sources import landing, stored, uploads

EXPECTED_SQL: dict[str, str] = {
    "top_customers_by_revenue": reports.TOP_CUSTOMERS_BY_REVENUE_SQL,
    "top_products_by_quantity": reports.TOP_PRODUCTS_BY_QUANTITY_SQL,
    "top_products_by_revenue": reports.TOP_PRODUCTS_BY_REVENUE_SQL,
    "top_customers_by_quantity": reports.TOP_CUSTOMERS_BY_QUANTITY_SQL,
    "order_line_revenue": reports.ORDER_LINE_REVENUE_SQL,
    "monthly_revenue": reports.MONTHLY_REVENUE_SQL,
    "monthly_revenue_filled": reports.MONTHLY_REVENUE_FILLED_SQL,
    "monthly_revenue_running_total": reports.MONTHLY_REVENUE_RUNNING_TOTAL_SQL,
    "month_over_month_revenue_change": reports.MONTH_OVER_MONTH_REVENUE_CHANGE_SQL,
    "customer_cohort_retention": reports.CUSTOMER_COHORT_RETENTION_SQL,
    "customer_monthly_revenue": reports.CUSTOMER_MONTHLY_REVENUE_SQL,
    "product_monthly_quantity": reports.PRODUCT_MONTHLY_QUANTITY_SQL,
    "top_customers_per_month": reports.TOP_CUSTOMERS_PER_MONTH_SQL,
    "nonpositive_amount_orders": reports.NONPOSITIVE_AMOUNT_ORDERS_SQL,
    "suspect_prices": reports.SUSPECT_PRICES_SQL,
    "customer_first_last_order": reports.CUSTOMER_FIRST_LAST_ORDER_SQL,
    "product_customer_reach": reports.PRODUCT_CUSTOMER_REACH_SQL,
    "products_bought_together": baskets.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "customer_revenue_share": reports.CUSTOMER_REVENUE_SHARE_SQL,
    "typed_order_table": stored.TYPED_ORDER_TABLE_SQL,
    "discover_landing_files": landing.DISCOVER_LANDING_FILES_SQL,
    "restart_pending_files": ledger.RESTART_PENDING_FILES_SQL,
    "ledger_orphan_markers": ledger.LEDGER_ORPHAN_MARKERS_SQL,
    "pending_backlog_by_feed": ledger.PENDING_BACKLOG_BY_FEED_SQL,
    "overwritten_uploads": uploads.OVERWRITTEN_UPLOADS_SQL,
    "landing_volume_by_day": profiles.LANDING_VOLUME_BY_DAY_SQL,
}
