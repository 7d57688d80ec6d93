import datetime as dt
import os
from decimal import Decimal

import brute_force as bf
import pytest

from salesflow.operators import merge
from salesflow.plans import jobs
from salesflow.tables import read_table

AS_OF = dt.datetime(2025, 1, 1)


def _files(spark, folder):
    files: dict[str, dict[int, str]] = {}
    for r in read_table(spark, folder, "landed_lines").select("source_file", "line_no", "value").collect():
        files.setdefault(r.source_file, {})[r.line_no] = r.value
    return files


def _clean(spark, folder, only=None):
    files = _files(spark, folder)
    if only is not None:
        files = {k: v for k, v in files.items() if k in only}
    _, parsed, _ = bf.parse_lines(files)
    return bf.clean_rows(parsed, AS_OF)


def _pending(spark, folder):
    ledger = {r.task_name for r in read_table(spark, folder, "task_ledger").collect()}
    out = set()
    for r in read_table(spark, folder, "landing_files").collect():
        if bf.eligible(r.path) and r.size_bytes > 0 and f"LoadData_{r.path}" not in ledger:
            out.add(r.path)
    return out


def _typed_stored(spark, folder):
    return {r.order_id: r.asDict() for r in jobs.typed_order_table(spark, folder).collect()}


VALUES = ["customer_id", "product_id", "quantity", "price", "order_date"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_dedup_last_wins(spark, folder):
    want = bf.dedup(_clean(spark, folder))
    got = {r.order_id: r.asDict() for r in jobs.dedup_last_wins(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, r in want.items():
        assert (got[k]["source_file"], got[k]["line_no"]) == (r["source_file"], r["line_no"])
        assert all(got[k][c] == r[c] for c in VALUES)


def test_upsert_orders_and_audit(spark, folder):
    pending = _pending(spark, folder)
    rows = _clean(spark, folder, pending)
    batch = bf.dedup(rows)
    stored = _typed_stored(spark, folder)
    want = dict(stored)
    for k, r in batch.items():
        want[k] = {"order_id": k, **{c: r[c] for c in VALUES}}
    got = {r.order_id: r.asDict() for r in jobs.upsert_orders(spark, folder).collect()}
    assert got == want

    seen = set(stored)
    want_ops = {}
    for r in sorted(rows, key=bf.delivery_key):
        want_ops[(r["source_file"], r["line_no"])] = "update" if r["order_id"] in seen else "insert"
        seen.add(r["order_id"])
    got_ops = {(r.source_file, r.line_no): r.op for r in jobs.upsert_audit_log(spark, folder).collect()}
    assert got_ops == want_ops

    summary = {r.source_file: (r.inserted, r.updated, r.final_rows)
               for r in jobs.upsert_change_summary(spark, folder).collect()}
    want_summary = {}
    for (sf, no), op in want_ops.items():
        ins, upd, fin = want_summary.get(sf, (0, 0, 0))
        r = next(x for x in rows if x["source_file"] == sf and x["line_no"] == no)
        final = batch[r["order_id"]]["source_file"] == sf and batch[r["order_id"]]["line_no"] == no
        want_summary[sf] = (ins + (op == "insert"), upd + (op == "update"), fin + final)
    assert summary == want_summary


def test_conflicting_order_versions(spark, folder):
    rows = _clean(spark, folder)
    by_id: dict[str, list] = {}
    for r in sorted(rows, key=bf.delivery_key):
        by_id.setdefault(r["order_id"], []).append(r)
    want = {}
    for k, rs in by_id.items():
        versions = {tuple(r[c] for c in VALUES) for r in rs}
        if len(versions) >= 2:
            want[k] = (len(rs), len(versions), rs[0]["source_file"], rs[-1]["source_file"])
    got = {r.order_id: (r.rows, r.versions, r.first_file, r.last_file)
           for r in jobs.conflicting_order_versions(spark, folder).collect()}
    assert got == want


def _rev(r):
    if r["quantity"] is None or r["price"] is None:
        return Decimal(0)
    return r["price"] * r["quantity"]


def test_daily_load_snapshots(spark, folder):
    files = _files(spark, folder)
    dialects, parsed, _ = bf.parse_lines(files)
    rows = bf.clean_rows(parsed, AS_OF)
    stored = _typed_stored(spark, folder)
    days = sorted({d for d in (bf.file_date(sf) for sf in dialects) if d is not None})
    want = {}
    for d in days:
        batch = bf.dedup([r for r in rows if (fd := bf.file_date(r["source_file"])) is not None and fd <= d])
        table = dict(stored)
        table.update(batch)
        total = sum((_rev(r) for r in table.values()), Decimal(0))
        want[d] = (len(table), total.quantize(Decimal("0.0001")))
    got = {r.day: (r.orders, r.revenue) for r in jobs.daily_load_snapshots(spark, folder).collect()}
    assert got == want


def test_months_restated_by_batch(spark, folder):
    stored = _typed_stored(spark, folder)
    batch = bf.dedup(_clean(spark, folder, _pending(spark, folder)))
    after = dict(stored)
    after.update(batch)

    def monthly(t):
        out: dict = {}
        for r in t.values():
            m = r["order_date"].strftime("%Y-%m") if r["order_date"] is not None else None
            out[m] = out.get(m, Decimal(0)) + _rev(r)
        return out
    b, a = monthly(stored), monthly(after)
    want = {}
    for m in set(a) | set(b):
        x, y = b.get(m, Decimal(0)).quantize(Decimal("0.0001")), a.get(m, Decimal(0)).quantize(Decimal("0.0001"))
        if x != y:
            want[m] = (x, y, y - x)
    got = {r.month: (r.before, r.after, r.change) for r in jobs.months_restated_by_batch(spark, folder).collect()}
    assert got == want


def test_dedup_handles_a_hot_key(spark):
    # Made-up rows: one order id repeated many times across files.
    rows = [("f/sales_data_2024-01-0%d.csv" % (i % 9 + 1), i, "hot", "c", "p", Decimal(i), Decimal(1),
             dt.datetime(2024, 1, 1)) for i in range(2000)]
    rows.append(("f/sales_data_2024-01-05.csv", 5000, "cold", "c", "p", Decimal(1), Decimal(1),
                 dt.datetime(2024, 1, 1)))
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, order_id string, customer_id string, "
                                     "product_id string, quantity decimal(18,4), price decimal(18,4), "
                                     "order_date timestamp_ntz")
    got = {r.order_id: (r.source_file, r.line_no) for r in merge.dedup_last_wins(df).collect()}
    assert got == {"hot": ("f/sales_data_2024-01-09.csv", 1997), "cold": ("f/sales_data_2024-01-05.csv", 5000)}
