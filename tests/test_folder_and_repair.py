import datetime as dt
import os

import brute_force as bf
import pytest
from conftest import lines_df

from salesflow.operators import reports
from salesflow.plans import ingest as plan
from salesflow.plans import jobs
from salesflow.tables import read_table

AS_OF = dt.datetime(2025, 1, 1)
VALUES = ["customer_id", "product_id", "quantity", "price", "order_date"]
HEADER = "order_id,customer_id,product_id,quantity,price,order_date"
# Deliveries made up for the tests: decimal commas, padded lines, an update of order 2.
DELIVERIES = {
    "shop/sales_data_2023-05-01.csv": [
        HEADER.replace(",", ";"), "1;c1;p1;2;12,5;2023-01-05", "2;c2;p2;1;40,0;2023-01-20", "3;c1;p2;3;40,0;2023-03-02"],
    "shop/sales_data_2023-05-02.csv": [HEADER + ";;;", "4,c3,p1,4,12.5,2023-03-09;;;"],
    "shop/sales_data_2023-05-03+é%20 (1).csv": [HEADER, "5,c2,p3,6,00.0,2023-04-11", "2,c2,p2,2,40.0,2023-01-20"],
    "sales_data_2023-05-04.csv": [HEADER.replace(",", ";") + ",,", "6;c4;p3;1;7.0;2023-02-14,,"],
}


def _write(folder, files, end="\n"):
    for name, lines in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as out:
            out.write(end.join(lines))


def _landed(spark, folder):
    files: dict[str, dict[int, str]] = {}
    for r in read_table(spark, folder, "landed_lines").collect():
        files.setdefault(r.source_file, {})[r.line_no] = r.value
    return files


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("repair,orders,revenue", [
    (False, "12345", {"c1": 145, "c2": 80, "c3": 50}), (True, "123456", {"c1": 145, "c2": 80, "c3": 50, "c4": 7})])
def test_csv_folder_loads_with_and_without_repair(spark, scratch, repair, orders, revenue):
    _write(scratch, DELIVERIES)
    _write(scratch, {"shop/empty.csv": [], "shop/notes.txt": ["x"], "shop/late.CSV": [HEADER]})
    got = jobs.load_csv_folder(spark, scratch, dt.datetime(2023, 6, 15), repair)
    assert sorted(r.order_id for r in got.collect()) == list(orders)
    assert {r.source_file for r in got.collect()} <= set(DELIVERIES)
    stored = got.withColumn("quantity", got.quantity.cast("double")).withColumn("price", got.price.cast("double"))
    assert {r.customer_id: r.total_revenue for r in reports.top_customers_by_revenue(stored).collect()} == revenue


def test_rebuild_with_repair(spark, folder):
    files, delimiters = bf.repair(_landed(spark, folder))
    want = bf.dedup(bf.clean_rows(bf.parse_lines(files, delimiters)[1], AS_OF))
    got = {r.order_id: r.asDict() for r in jobs.rebuild_with_repair(spark, folder).collect()}
    assert got == want


def _made_orders(spark, n):
    return spark.createDataFrame(
        [(str(i), "c", "p", 1.0, 2.0, "2024-01-01 00:00:00") for i in range(n)],
        "order_id string, customer_id string, product_id string, quantity double, price double, order_date string")


def _listing(lines):
    return lines.filter("line_no = 1").selectExpr(
        "source_file path", "feed", "10L size_bytes", "timestamp_ntz'2024-02-02' modified_at")


def test_a_load_writes_what_its_batch_holds(spark, scratch):
    wh = plan.Warehouse(spark, scratch)
    wh.create_tables(_made_orders(spark, 5000))
    lines = lines_df(spark, {"shop/a.csv": [HEADER, *(f"{7 * i},c9,p,3,4,2024-02-02" for i in range(200))]})
    assert plan.ingest(spark, wh, _listing(lines), lines, AS_OF).files == 1
    entry = wh.orders._entry()
    assert (entry.base_rows, entry.changed_rows, len(entry.changes)) == (5000, 200, 1)
    assert wh.ledger._entry().changed_rows == 3
    got = wh.orders.read().collect()
    assert len(got) == 5000 and {r.order_id for r in got if r.customer_id == "c9"} == {str(7 * i) for i in range(200)}
    assert plan.ingest(spark, wh, _listing(lines), lines, AS_OF).files == 0 and wh.orders._entry() == entry


def test_uploaded_orders_reach_the_order_table(spark, folder):
    landed = {name: dict(lines) for name, lines in _landed(spark, folder).items()}
    sizes = {r.path: r.size_bytes for r in read_table(spark, folder, "landing_files").collect()}
    marked = {r.task_name for r in read_table(spark, folder, "task_ledger").collect()}
    latest = {}
    for r in read_table(spark, folder, "upload_bodies").collect():
        name = f"{'unassigned' if r.feed is None else r.feed}/sales_data_{r.received_at:%Y-%m-%d}.csv"
        latest[name] = max(latest.get(name, (r.received_at, r.upload_id, r.body)), (r.received_at, r.upload_id, r.body))
    for name, (_, _, body) in latest.items():
        lines = body.split("\n")
        landed[name] = {i + 1: bf.strip_cr(v) if i < len(lines) - 1 else v
                        for i, v in enumerate(lines) if v or i < len(lines) - 1}
        sizes[name] = len(body.encode())
    pending = {n: v for n, v in landed.items()
               if bf.eligible(n) and sizes.get(n, 0) > 0 and f"LoadData_{n}" not in marked}
    new = bf.dedup(bf.clean_rows(bf.parse_lines(pending)[1], AS_OF))
    want = {r.order_id: tuple(r[c] for c in VALUES) for r in jobs.typed_order_table(spark, folder).collect()}
    want |= {k: tuple(r[c] for c in VALUES) for k, r in new.items()}
    assert {r.order_id: tuple(r[c] for c in VALUES) for r in jobs.ingest_uploads(spark, folder).collect()} == want


def test_order_version_history(spark, folder):
    days: dict = {}
    for r in sorted(bf.clean_rows(bf.parse_lines(_landed(spark, folder))[1], AS_OF), key=bf.delivery_key):
        date = bf.file_date(r["source_file"])
        if date:
            days.setdefault(r["order_id"], {})[date] = tuple(r[c] for c in VALUES)
    want = set()
    for order, seen in days.items():
        versions = []
        for day in sorted(seen):
            if not versions or versions[-1][0] != seen[day]:
                versions.append((seen[day], day))
        ends = [day for _, day in versions[1:]] + [None]
        want |= {(order, i + 1, *v, day, end) for i, ((v, day), end) in enumerate(zip(versions, ends))}
    got = [tuple(r) for r in jobs.order_version_history(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_reconcile_stored_orders(spark, folder):
    marked = {r.task_name for r in read_table(spark, folder, "task_ledger").collect()}
    loaded = {n: v for n, v in _landed(spark, folder).items() if f"LoadData_{n}" in marked}
    parsed = bf.parse_lines(loaded)[1]
    dated = {(r["source_file"], r["line_no"]): bf.read_date(r["order_date"]) is not None for r in parsed}
    expected = bf.dedup(bf.clean_rows(parsed, AS_OF))
    stored = {r.order_id: r for r in jobs.typed_order_table(spark, folder).collect()}
    want = {(k, "unexplained", None, None, None) for k in stored.keys() - expected.keys()}
    for k, r in expected.items():
        place = (r["source_file"], r["line_no"])
        if k not in stored:
            want.add((k, "missing", None, *place))
        elif names := tuple(c for c in VALUES if stored[k][c] != r[c] and (c != "order_date" or dated[place])):
            want.add((k, "changed", names, *place))
    got = [(r.order_id, r.issue, r.differs and tuple(r.differs), r.source_file, r.line_no)
           for r in jobs.reconcile_stored_orders(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_reject_samples_name_what_is_wrong(spark):
    lines = lines_df(spark, {"shop/a.csv": ["﻿" + HEADER + "\r", "1,c,p,1,1,2024-01-01,more", "NA,,p", " ", "2,c,p"]})
    dialects = jobs.dialects.file_dialects(lines)
    got = {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in jobs.clean.rejected_lines(
        jobs.line_source.split_lines(lines, dialects), dialects).collect()}
    assert got == {
        ("shop", "too_many_fields", "shop/a.csv", 2, "1,c,p,1,1,2024-01-01,more", HEADER, 6, 7, None),
        ("shop", "missing_key", "shop/a.csv", 3, "NA,,p", HEADER, 6, 3, ("order_id", "customer_id"))}
