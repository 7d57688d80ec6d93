"""Job entry points: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the landing tables (``landed_lines``, ``landing_files``,
``task_ledger``, ``stored_orders``, ``upload_bodies``) as Parquet. Jobs that
depend on the run time use ``AS_OF``; jobs that write return what they wrote,
read back. Order tables, ledgers, rejects, audit rows and metrics go to the
warehouse folder named by ``spark.salesflow.warehouse``, where they last from
run to run. Without that setting, and for exports, each call writes to a fresh
folder under the session's shared work folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.dates import file_date
from salesflow.operators import approx, baskets, clean, history, ledger, merge, profiles, reconcile, reports, senders
from salesflow.plans import ingest as ingest_plan, take_back
from salesflow.plans.joins import broadcast_if_small, stage
from salesflow.plans.partitioning import spread_scan
from salesflow.plans.store import VersionedTable
from salesflow.session import new_run_dir
from salesflow.sinks import files as sinks
from salesflow.sources import dialects, folder as folder_source, landing, lines as line_source, records, stored, uploads
from salesflow.streaming import jobs as streams, orders as order_streams
from salesflow.tables import read_table

# Run time used by the jobs for defaulted dates and completion markers.
AS_OF = "2025-01-01 00:00:00"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _lines(spark, folder):
    return spread_scan(_t(spark, folder, "landed_lines"))


def _parsed(spark, folder):
    return line_source.parse_order_lines(_lines(spark, folder))


def _clean_rows(spark, folder):
    return clean.clean_order_rows(_parsed(spark, folder), AS_OF)


def _stored(spark, folder):
    return _t(spark, folder, "stored_orders")


def _typed(spark, folder):
    return stored.typed_order_table(_stored(spark, folder))


def _warehouse(spark, name):
    """The lasting warehouse of the session, or a new one for the job ``name``."""
    return ingest_plan.Warehouse(spark, spark.conf.get("spark.salesflow.warehouse", None) or new_run_dir(spark, name))


def _warehouse_with_tables(spark, folder, name):
    wh = _warehouse(spark, name)
    wh.create_tables(_stored(spark, folder), _t(spark, folder, "task_ledger"))
    return wh


def _run_id():
    return f"run-{uuid.uuid4().hex}"


def _pending_rows(spark, folder, markers=None):
    """Cleaned rows of the files the ledger still lists as pending."""
    markers = _t(spark, folder, "task_ledger") if markers is None else markers
    pending = ledger.restart_pending_files(_t(spark, folder, "landing_files"), markers)
    lines = _lines(spark, folder).join(
        broadcast_if_small(pending.select("source_file")), "source_file", "left_semi")
    return stage(clean.clean_order_rows(line_source.parse_order_lines(lines), AS_OF), "pending-rows")


# Parsing and cleaning -------------------------------------------------------

def detect_file_dialects(spark, folder):
    return dialects.detect_file_dialects(_lines(spark, folder))


def normalize_file_headers(spark, folder):
    return dialects.normalize_file_headers(_lines(spark, folder))


def files_missing_columns(spark, folder):
    return dialects.files_missing_columns(_lines(spark, folder))


def parse_order_lines(spark, folder):
    return _parsed(spark, folder)


def reject_overlong_lines(spark, folder):
    rejects = line_source.reject_overlong_lines(_lines(spark, folder))
    return _warehouse(spark, "rejects").record(rejects, "rejects", _run_id())


def clean_order_ids(spark, folder):
    return clean.clean_order_ids(_parsed(spark, folder))


def parse_order_amounts(spark, folder):
    return clean.parse_order_amounts(_parsed(spark, folder))


def parse_order_dates(spark, folder):
    return clean.parse_order_dates(_parsed(spark, folder), AS_OF)


def rows_missing_keys(spark, folder):
    return _warehouse(spark, "rejects").record(clean.rows_missing_keys(_parsed(spark, folder)), "rejects", _run_id())


def reject_samples_by_reason(spark, folder):
    lines = _lines(spark, folder)
    found = stage(dialects.file_dialects(lines), "dialects")
    return clean.rejected_lines(line_source.split_lines(lines, found), found)


def clean_order_rows(spark, folder):
    return _clean_rows(spark, folder)


def export_orders_csv(spark, folder):
    path = os.path.join(new_run_dir(spark, "export"), "orders_csv")
    sinks.write_order_csv(_clean_rows(spark, folder), path)
    return spark.read.text(path)


def date_format_profile(spark, folder):
    return profiles.date_format_profile(_lines(spark, folder))


# Landing area and ledger ---------------------------------------------------

def discover_landing_files(spark, folder):
    return landing.discover_landing_files(_t(spark, folder, "landing_files"))


def restart_pending_files(spark, folder):
    return ledger.restart_pending_files(_t(spark, folder, "landing_files"), _t(spark, folder, "task_ledger"))


def record_processed_files(spark, folder):
    """The ledger after loading every pending file; markers follow the commit of the orders they vouch for."""
    return _ingested(spark, folder).ledger.read()


def pending_backlog_by_feed(spark, folder):
    return ledger.pending_backlog_by_feed(_t(spark, folder, "landing_files"), _t(spark, folder, "task_ledger"))


def ledger_orphan_markers(spark, folder):
    return ledger.ledger_orphan_markers(_t(spark, folder, "task_ledger"), _t(spark, folder, "landing_files"))


def landing_volume_by_day(spark, folder):
    return profiles.landing_volume_by_day(_t(spark, folder, "landing_files"), _lines(spark, folder))


def feed_header_drift(spark, folder):
    return profiles.feed_header_drift(_lines(spark, folder), _t(spark, folder, "landing_files"))


def redelivered_files(spark, folder):
    return profiles.redelivered_files(_lines(spark, folder))


def land_uploads(spark, folder):
    return uploads.store_landings(_warehouse(spark, "landings").landings, _t(spark, folder, "upload_bodies"))


def overwritten_uploads(spark, folder):
    return uploads.overwritten_uploads(_t(spark, folder, "upload_bodies"))


# Keyed merge ---------------------------------------------------------------

def dedup_last_wins(spark, folder):
    return merge.dedup_last_wins(_clean_rows(spark, folder))


def conflicting_order_versions(spark, folder):
    return merge.conflicting_order_versions(_clean_rows(spark, folder))


def upsert_orders(spark, folder):
    """The order table with all pending files' rows; they stay pending, and a repeat writes the same rows."""
    wh = _warehouse_with_tables(spark, folder, "upsert")
    wh.orders.upsert(merge.dedup_last_wins(_pending_rows(spark, folder, wh.ledger.read())))
    return wh.orders.read()


def take_back_file(spark, folder, source_file=None):
    """The order table after all pending files were loaded and one, by default the largest, was taken back."""
    wh = _ingested(spark, folder)
    source_file = source_file or take_back.most_applied_file(wh.recorded("audit"))
    if source_file is not None:
        take_back.take_back_file(spark, wh, source_file)
    return wh.orders.read()


def upsert_audit_log(spark, folder):
    audit = merge.upsert_audit_log(_stored(spark, folder), _pending_rows(spark, folder))
    return _warehouse(spark, "audit").record(audit, "audit", _run_id()).drop("final")


def upsert_change_summary(spark, folder):
    return merge.upsert_change_summary(merge.upsert_audit_log(_stored(spark, folder), _pending_rows(spark, folder)))


def typed_order_table(spark, folder):
    return _typed(spark, folder)


# Profiles and history ------------------------------------------------------

def file_ingest_metrics(spark, folder):
    out = profiles.file_ingest_metrics(_lines(spark, folder), AS_OF).select(*profiles.METRIC_COLUMNS)
    return _warehouse_with_tables(spark, folder, "metrics").record(out, "ingest_metrics", _run_id())


def reject_rate_by_feed(spark, folder):
    return profiles.reject_rate_by_feed(profiles.file_ingest_metrics(_lines(spark, folder), AS_OF))


def late_arriving_rows(spark, folder):
    return profiles.late_arriving_rows(_lines(spark, folder), AS_OF)


def daily_load_snapshots(spark, folder):
    lines = _lines(spark, folder)
    days = dialects.file_dialects(lines).select(file_date("source_file").alias("day")) \
        .filter(F.col("day").isNotNull())
    return history.daily_load_snapshots(_typed(spark, folder), _clean_rows(spark, folder), days)


def order_version_history(spark, folder):
    return history.order_version_history(_clean_rows(spark, folder))


def top_lists_by_delivery_day(spark, folder):
    return history.top_lists_by_day(_typed(spark, folder), stage(_clean_rows(spark, folder), "clean-rows"))


def sender_date_order(spark, folder):
    return senders.sender_date_order(_lines(spark, folder))


def unusual_deliveries(spark, folder):
    return senders.unusual_deliveries(_lines(spark, folder))


def reconcile_stored_orders(spark, folder):
    loaded = broadcast_if_small(reconcile.loaded_files(_t(spark, folder, "task_ledger")))
    lines = _lines(spark, folder).join(loaded, "source_file", "left_semi")
    rows = clean.cleaned_lines(line_source.parse_order_lines(lines), AS_OF).filter("has_keys")
    return reconcile.reconcile_stored_orders(_typed(spark, folder), rows)


def months_restated_by_batch(spark, folder):
    batch = merge.dedup_last_wins(_pending_rows(spark, folder))
    return history.months_restated_by_batch(_typed(spark, folder), batch)


# Reports -------------------------------------------------------------------

def order_line_revenue(spark, folder):
    return reports.order_line_revenue(_stored(spark, folder))


def top_customers_by_revenue(spark, folder):
    return reports.top_customers_by_revenue(_stored(spark, folder))


def top_products_by_quantity(spark, folder):
    return reports.top_products_by_quantity(_stored(spark, folder))


def top_products_by_revenue(spark, folder):
    return reports.top_products_by_revenue(_stored(spark, folder))


def top_customers_by_quantity(spark, folder):
    return reports.top_customers_by_quantity(_stored(spark, folder))


def monthly_revenue(spark, folder):
    return reports.monthly_revenue(_stored(spark, folder))


def monthly_revenue_filled(spark, folder):
    return reports.monthly_revenue_filled(_stored(spark, folder))


def monthly_revenue_running_total(spark, folder):
    return reports.monthly_revenue_running_total(_stored(spark, folder))


def month_over_month_revenue_change(spark, folder):
    return reports.month_over_month_revenue_change(_stored(spark, folder))


def report_bundle(spark, folder):
    return reports.report_bundle(_stored(spark, folder))


def report_json_records(spark, folder):
    return reports.report_json_records(reports.report_bundle(_stored(spark, folder)))


def customer_revenue_share(spark, folder):
    return reports.customer_revenue_share(_stored(spark, folder))


def customer_cohort_retention(spark, folder):
    return reports.customer_cohort_retention(_stored(spark, folder))


def customer_monthly_revenue(spark, folder):
    return reports.customer_monthly_revenue(_stored(spark, folder))


def product_monthly_quantity(spark, folder):
    return reports.product_monthly_quantity(_stored(spark, folder))


def top_customers_per_month(spark, folder):
    return reports.top_customers_per_month(_stored(spark, folder))


def nonpositive_amount_orders(spark, folder):
    return reports.nonpositive_amount_orders(_stored(spark, folder))


def suspect_prices(spark, folder):
    return reports.suspect_prices(_typed(spark, folder))


def customer_first_last_order(spark, folder):
    return reports.customer_first_last_order(_typed(spark, folder), _stored(spark, folder))


def product_customer_reach(spark, folder):
    return reports.product_customer_reach(_stored(spark, folder))


def approx_distinct_customers_by_month(spark, folder):
    return approx.approx_distinct_customers_by_month(_stored(spark, folder))


def products_bought_together(spark, folder):
    return baskets.products_bought_together(_stored(spark, folder))


def approx_top_products_by_quantity(spark, folder):
    return approx.approx_top_products_by_quantity(_stored(spark, folder))


def approx_order_value_quantiles(spark, folder):
    return approx.approx_order_value_quantiles(_stored(spark, folder))


# Whole jobs ----------------------------------------------------------------

def _ingested(spark, folder):
    wh = _warehouse_with_tables(spark, folder, "ingest")
    ingest_plan.ingest(spark, wh, _t(spark, folder, "landing_files"), _lines(spark, folder), AS_OF)
    return wh


def ingest_landing_batch(spark, folder):
    return _ingested(spark, folder).orders.read()


def rebuild_orders_from_landing(spark, folder):
    wh = ingest_plan.Warehouse(spark, new_run_dir(spark, "rebuild"))
    return ingest_plan.rebuild_orders(spark, wh, _t(spark, folder, "landing_files"),
                                      _lines(spark, folder), AS_OF).select(*stored.ORDER_COLUMNS)


def rebuild_with_repair(spark, folder):
    wh = ingest_plan.Warehouse(spark, new_run_dir(spark, "rebuild"))
    return ingest_plan.rebuild_orders(spark, wh, None, _lines(spark, folder), AS_OF, repair=True)


def rebuild_with_matched_headers(spark, lines, as_of=AS_OF):
    """An order table from landed ``lines`` in which misspelt header names supply the columns they are meant for."""
    wh = ingest_plan.Warehouse(spark, new_run_dir(spark, "rebuild"))
    return ingest_plan.rebuild_orders(spark, wh, None, lines, as_of, match_names=True)


def ingest_uploads(spark, folder):
    wh = _warehouse_with_tables(spark, folder, "ingest")
    files, lines = uploads.landing_with_uploads(
        _t(spark, folder, "landing_files"), _lines(spark, folder), _t(spark, folder, "upload_bodies"),
        new_run_dir(spark, "landing"))
    ingest_plan.ingest(spark, wh, files, lines, AS_OF)
    return wh.orders.read()


def load_csv_folder(spark, path, as_of=AS_OF, repair=False):
    """An order table from the CSV files below an absolute folder ``path``."""
    wh = ingest_plan.Warehouse(spark, new_run_dir(spark, "load"))
    return ingest_plan.rebuild_orders(spark, wh, folder_source.folder_files(spark, path),
                                      folder_source.folder_lines(spark, path), as_of, repair)


def load_multiline_csv(spark, path, as_of=AS_OF, repair=False):
    """Like ``load_csv_folder``, for files whose quoted fields may hold line breaks."""
    wh = ingest_plan.Warehouse(spark, new_run_dir(spark, "load"))
    return ingest_plan.rebuild_orders(spark, wh, folder_source.folder_files(spark, path),
                                      records.whole_records(folder_source.folder_lines(spark, path)), as_of, repair)


def report_after_ingest(spark, folder):
    return reports.report_bundle(ingest_landing_batch(spark, folder))


def commit_order_snapshot(spark, folder):
    table = VersionedTable(spark, os.path.join(new_run_dir(spark, "snapshot"), "orders"), "order_id")
    table.commit(_typed(spark, folder))
    table.upsert(merge.dedup_last_wins(_pending_rows(spark, folder)))
    return table.read()


def insight_digest(spark, folder):
    return reports.insight_digest(reports.report_bundle(_stored(spark, folder)))


# Streams ---------------------------------------------------------------------

def _stream_dirs(spark, name):
    root = new_run_dir(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "_checkpoint")


def stream_reject_lines(spark, folder):
    out, ck = _stream_dirs(spark, "stream_rejects")
    return streams.stream_reject_lines(spark, streams.read_stream(spark, folder, "landed_lines"), out, ck)


def stream_file_metrics(spark, folder):
    out, ck = _stream_dirs(spark, "stream_metrics")
    return streams.stream_file_metrics(spark, streams.read_stream(spark, folder, "landed_lines"), AS_OF, out, ck)


def stream_landing_volume(spark, folder):
    out, ck = _stream_dirs(spark, "stream_volume")
    return streams.stream_landing_volume(spark, streams.read_stream(spark, folder, "landing_files"),
                                         streams.read_stream(spark, folder, "landed_lines"), out, ck)


def stream_land_uploads(spark, folder):
    out, ck = _stream_dirs(spark, "stream_uploads")
    return streams.stream_land_uploads(spark, streams.read_stream(spark, folder, "upload_bodies"), out, ck)


def _stream_warehouse(spark, folder, name):
    wh = ingest_plan.Warehouse(spark, new_run_dir(spark, name))
    wh.create_tables(_stored(spark, folder))
    return wh


def ingest_landing_stream(spark, folder):
    wh = _stream_warehouse(spark, folder, "stream_ingest")
    return streams.ingest_landing_stream(spark, wh, streams.read_stream(spark, folder, "landed_lines"), AS_OF,
                                         os.path.join(wh.root, "_checkpoint"))


def stream_csv_folder(spark, path, root=None, as_of=AS_OF):
    """The order table after loading the CSV files below ``path`` that are new since the last call with this ``root``."""
    return order_streams.stream_csv_folder(spark, path, root or new_run_dir(spark, "stream_folder"), as_of)


def stream_partial_files(spark, folder):
    return order_streams.stream_partial_files(spark, streams.read_stream(spark, folder, "landed_lines"),
                                              new_run_dir(spark, "stream_pieces"), AS_OF)


def stream_monthly_revenue(spark, folder):
    wh = _stream_warehouse(spark, folder, "stream_monthly")
    monthly = VersionedTable(spark, wh.folder("monthly_revenue"))
    streams.start_monthly(monthly, wh.orders.read())
    streams.ingest_landing_stream(spark, wh, streams.read_stream(spark, folder, "landed_lines"), AS_OF,
                                  os.path.join(wh.root, "_checkpoint"), monthly)
    return monthly.read().select("month", F.col("total_revenue").cast("double").alias("total_revenue"))
