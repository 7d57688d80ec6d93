"""Profiles, approximate reports and whole jobs against plain Python over the same tables."""

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import brute_force as bf
import pytest

from salesflow.operators import approx, reports
from salesflow.plans import jobs
from salesflow.tables import read_table

AS_OF = dt.datetime(2025, 1, 1)
IDS = ["order_id", "customer_id", "product_id"]
VALUES = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date"]

TIME = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
DATE_FORMS = {
    "empty": "", "iso_date": r"\d{4}-\d\d-\d\d", "iso_datetime": r"\d{4}-\d\d-\d\d" + TIME,
    "iso_offset": r"\d{4}-\d\d-\d\d" + TIME + r"(Z|[+-]\d\d:\d\d)", "ymd_slash": r"\d{4}/\d\d?/\d\d?",
    "dmy_slash": r"(1[3-9]|[2-9]\d)/\d\d?/\d{4}", "mdy_slash": r"\d\d?/\d\d?/\d{4}", "compact": r"\d{8}",
    "month_name": rf"(?i:{'|'.join(bf.MONTHS)}) \d\d?, \d{{4}}", "other": "(?s:.*)",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def landed(spark, folder):
    """(sender of each file, its dialect, parsed lines, over-long lines)."""
    feeds, files = {}, defaultdict(dict)
    for r in read_table(spark, folder, "landed_lines").collect():
        feeds[r.source_file] = r.feed
        files[r.source_file][r.line_no] = r.value
    return feeds, *bf.parse_lines(files)


def listing(spark, folder):
    return {r.path: r for r in read_table(spark, folder, "landing_files").collect()}


def has_keys(row):
    return all(bf.clean_id(row[c]) is not None for c in IDS)


def test_date_format_profile(spark, folder, landed):
    def form(text):
        return next(n for n, p in DATE_FORMS.items() if re.fullmatch(p, (text or "").strip(), re.ASCII))

    want = Counter((r["source_file"], form(r["order_date"])) for r in landed[2])
    assert {(r.source_file, r.date_format): r.n_rows for r in jobs.date_format_profile(spark, folder).collect()} == want


def test_feed_header_drift(spark, folder, landed):
    feeds, dialects, _, _ = landed
    files, want = listing(spark, folder), defaultdict(list)
    for name, (delimiter, header, _) in dialects.items():
        want[feeds[name], delimiter, tuple(header)].append(files[name].modified_at if name in files else None)
    got = {(r.feed, r.delimiter, tuple(r.header)): (r.files, r.first_seen, r.last_seen)
           for r in jobs.feed_header_drift(spark, folder).collect()}
    assert got == {k: (len(v), min(filter(None, v), default=None), max(filter(None, v), default=None)) for k, v in want.items()}


def test_reject_rate_by_feed(spark, folder, landed):
    feeds, dialects, parsed, overlong = landed
    want = {feeds[name]: Counter() for name in dialects}
    for name in dialects:
        want[feeds[name]]["files"] += 1
    for name, *_ in overlong:
        want[feeds[name]].update(["rows_read", "bad_lines"])
    for r in parsed:
        kept = has_keys(r)
        want[feeds[r["source_file"]]].update(
            ["rows_read"] + ["missing_keys"] * (not kept) + ["dates_defaulted"] * (kept and bf.read_date(r["order_date"]) is None))
    got = {r.feed: r.asDict() for r in jobs.reject_rate_by_feed(spark, folder).collect()}
    assert got.keys() == want.keys()
    for feed, n in want.items():
        assert all(got[feed][c] == n[c] for c in ("files", "rows_read", "bad_lines", "missing_keys", "dates_defaulted"))
        rate = (n["bad_lines"] + n["missing_keys"]) / n["rows_read"] if n["rows_read"] else None
        assert got[feed]["reject_rate"] == (rate if rate is None else pytest.approx(rate))


def test_late_arriving_rows(spark, folder, landed):
    want = Counter()
    for r in filter(has_keys, landed[2]):
        landed_on, ordered = bf.file_date(r["source_file"]), bf.read_date(r["order_date"])
        if landed_on and ordered and (landed_on - ordered.date()).days > 30:
            want[r["source_file"], r["line_no"], ordered, landed_on, (landed_on - ordered.date()).days] += 1
    got = jobs.late_arriving_rows(spark, folder).collect()
    assert want and Counter((r.source_file, r.line_no, r.order_date, r.file_date, r.days_late) for r in got) == want


def test_approximate_reports(spark, folder):
    sales = reports.sales_view(read_table(spark, folder, "stored_orders")).collect()
    months, units = defaultdict(list), defaultdict(float)
    for r in sales:
        months[r.month].append(r)
        if r.product_id is not None and r.quantity is not None:
            units[r.product_id] += r.quantity
    customers = {r.month: r for r in jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    assert customers.keys() == months.keys()
    for month, rows in months.items():
        exact = len({r.customer_id for r in rows} - {None})
        assert customers[month].orders == len(rows)
        assert abs(customers[month].customers - exact) <= (0.05 * exact if exact >= 1000 else 50)

    quantiles = {r.month: r for r in jobs.approx_order_value_quantiles(spark, folder).collect()}
    revenues = {m: sorted(r.revenue for r in rows if r.revenue is not None) for m, rows in months.items() if m}
    assert quantiles.keys() == {m for m, v in revenues.items() if v}
    for month, row in quantiles.items():
        values = revenues[month]
        assert row.orders == len(values)
        for q in (25, 50, 75, 95):
            ranks = [i for i, v in enumerate(values, 1) if v == row[f"p{q}"]]
            slack = 0.01 * len(values) + 1
            assert ranks and ranks[0] - slack <= q / 100 * len(values) <= ranks[-1] + slack

    top = jobs.approx_top_products_by_quantity(spark, folder).collect()
    want = sorted(units.items(), key=lambda x: (-round(x[1], 6), x[0].encode()))[:len(top)]
    assert len(top) >= min(20, len(units))
    assert [(r.rank, r.product_id) for r in sorted(top)] == [(i, p) for i, (p, _) in enumerate(want, 1)]


def test_every_large_product_is_a_best_seller(spark):
    rows = [("o", "c", f"p{i:03}", 10.0 if i < 30 else 0.1, 1.0, None) for i in range(120)]
    sales = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(VALUES, ["string"] * 3 + ["double"] * 2 + ["string"])))
    assert [r.product_id for r in approx.approx_top_products_by_quantity(sales).collect()] == [f"p{i:03}" for i in range(30)]


def test_bundle_as_json_and_prose(spark, folder):
    bundle = {(r.section, r.rank): r for r in jobs.report_bundle(spark, folder).collect()}
    records = {(r.section, r.rank): json.loads(r.json) for r in jobs.report_json_records(spark, folder).collect()}
    assert records.keys() == bundle.keys()
    for (section, rank), row in bundle.items():
        key, measure = reports.SECTION_COLUMNS[section]
        assert list(records[section, rank].items()) == [(key, row.key), (measure, row.value)]
    digest = {r.section: r.summary for r in jobs.insight_digest(spark, folder).collect()}
    assert digest.keys() == {s for s, _ in bundle}
    assert all((row.key or "unknown") in digest[s] for (s, _), row in bundle.items() if s < 5)
    months = [row for (s, _), row in bundle.items() if s == 5]
    assert max(months, key=lambda r: r.value).key in digest[5] and min(r.key for r in months) in digest[5]


def orders_of(df):
    return {r.order_id: tuple(r[c] for c in VALUES) for r in df.collect()}


def test_loads_end_in_the_same_orders_and_ledger(spark, folder, landed):
    files = listing(spark, folder)
    listed = {p for p, r in files.items() if bf.eligible(p) and r.size_bytes > 0}
    markers = {r.task_name: r.completed_at for r in read_table(spark, folder, "task_ledger").collect()}
    pending = {p for p in listed if f"LoadData_{p}" not in markers}

    def loaded(paths):
        rows = bf.dedup(bf.clean_rows([r for r in landed[2] if r["source_file"] in paths], AS_OF))
        return {k: tuple(r[c] for c in VALUES) for k, r in rows.items()}

    assert orders_of(jobs.rebuild_orders_from_landing(spark, folder)) == loaded(listed)
    want = orders_of(jobs.typed_order_table(spark, folder)) | loaded(pending)
    assert orders_of(jobs.commit_order_snapshot(spark, folder)) == want

    new = {f"{s}_{p}": "2025-01-01T00:00:00.000000" for p in pending for s in ("ExtractData", "TransformData", "LoadData")}
    ledger = jobs.record_processed_files(spark, folder).collect()
    assert len(ledger) == len(markers | new) and {r.task_name: r.completed_at for r in ledger} == markers | new

    spent = defaultdict(float)
    for _, customer, _, quantity, price, _ in want.values():
        spent[customer] += float((quantity or 0) * (price or 0))
    top = sorted((r.rank, r.value) for r in jobs.report_after_ingest(spark, folder).collect() if r.section == 1)
    assert [v for _, v in top] == pytest.approx(sorted(spent.values(), reverse=True)[:5])


def test_a_lasting_warehouse_keeps_every_run(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.salesflow.warehouse", scratch)
    try:
        runs = defaultdict(list)
        for _ in range(2):
            runs["rejects"] += [jobs.reject_overlong_lines(spark, folder).count(), jobs.rows_missing_keys(spark, folder).count()]
            runs["audit"].append(jobs.upsert_audit_log(spark, folder).count())
            runs["ingest_metrics"].append(jobs.file_ingest_metrics(spark, folder).count())
        for name, counts in runs.items():
            assert min(counts) > 0 and spark.read.parquet(os.path.join(scratch, name)).count() == sum(counts)
        first = orders_of(jobs.ingest_landing_batch(spark, folder))
        versions = len(spark.read.json(os.path.join(scratch, "orders", "_commits")).collect())
        assert orders_of(jobs.ingest_landing_batch(spark, folder)) == first
        assert len(spark.read.json(os.path.join(scratch, "orders", "_commits")).collect()) == versions == 2
    finally:
        spark.conf.unset("spark.salesflow.warehouse")
