"""Versioned tables, runs that were stopped, and files that are taken back."""

import datetime as dt
import os
import random

import brute_force as bf
import pytest
from conftest import lines_df
from test_folder_and_repair import HEADER, VALUES, _landed, _listing, _made_orders

from salesflow.plans import ingest as plan
from salesflow.plans import jobs, store
from salesflow.plans.take_back import take_back_file
from salesflow.sources import stored, uploads
from salesflow.tables import read_table

AS_OF = dt.datetime(2025, 1, 1)


def _orders(wh):
    return {r.order_id: tuple(r[c] for c in VALUES) for r in wh.orders.read().collect()}


def test_changes_read_like_rewritten_tables(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "FOLD_CHANGES", 3)
    r, table = random.Random(1), store.VersionedTable(spark, scratch, "k")
    want = {k: 0 for k in range(40)}
    table.commit(spark.createDataFrame(list(want.items()), "k int, v int"))
    states = [dict(want)]
    for version in range(8):
        rows, gone = {r.randrange(60): version for _ in range(4)}, r.randrange(60)
        rows.pop(gone, None)
        table.upsert(spark.createDataFrame(list(rows.items()), "k int, v int"), gone=spark.createDataFrame([(gone,)], "k int"))
        want |= rows
        want.pop(gone, None)
        states.append(dict(want))
    for version, state in enumerate(states):
        got = table.read(version + 1).collect()
        assert len(got) == len(state) and {x.k: x.v for x in got} == state
    assert len(table._entry().changes) <= 4


@pytest.mark.parametrize("stop_at", ["runs", "orders", "ledger"])
def test_a_stopped_load_loses_no_order_that_lands_meanwhile(spark, scratch, stop_at, monkeypatch):
    wh = plan.Warehouse(spark, scratch)
    wh.create_tables(_made_orders(spark, 3))
    early = {"shop/a.csv": [HEADER, "1,first,p,1,1,", "10,new,p,1,1,2024-02-02"]}
    late = {"shop/b.csv": [HEADER, "2,second,p,1,1,2024-02-02", "11,new,p,1,1,2024-02-02"]}
    record = store.VersionedTable._record

    def stopping(self, *args):
        if self.root.endswith(stop_at):
            raise RuntimeError("stopped")
        return record(self, *args)

    monkeypatch.setattr(store.VersionedTable, "_record", stopping)
    first = lines_df(spark, early)
    with pytest.raises(RuntimeError, match="stopped"):
        plan.ingest(spark, wh, _listing(first), first, AS_OF)
    monkeypatch.setattr(store.VersionedTable, "_record", record)
    both = lines_df(spark, early | late)
    assert plan.ingest(spark, wh, _listing(both), both, dt.datetime(2026, 1, 1)).files == 2
    got = _orders(wh)
    assert {k: v[0] for k, v in got.items()} == {"0": "c", "1": "first", "2": "second", "10": "new", "11": "new"}
    # A run keeps the run time that it started with.
    assert got["1"][-1] == (dt.datetime(2026, 1, 1) if stop_at == "runs" else AS_OF)
    assert plan.ingest(spark, wh, _listing(both), both, AS_OF).files == 0 and _orders(wh) == got


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_table_without_a_taken_back_file(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    marked = {r.task_name for r in read_table(spark, folder, "task_ledger").collect()}
    landed, sizes = _landed(spark, folder), {r.path: r.size_bytes for r in read_table(spark, folder, "landing_files").collect()}
    pending = {n: v for n, v in landed.items() if bf.eligible(n) and sizes.get(n, 0) > 0 and f"LoadData_{n}" not in marked}
    applied = [r["source_file"] for r in bf.clean_rows(bf.parse_lines(pending)[1], AS_OF)]
    largest = min(set(applied), key=lambda n: (-applied.count(n), n.encode()))
    del pending[largest]
    want = {r.order_id: tuple(r[c] for c in VALUES) for r in jobs.typed_order_table(spark, folder).collect()}
    want |= {k: tuple(r[c] for c in VALUES) for k, r in bf.dedup(bf.clean_rows(bf.parse_lines(pending)[1], AS_OF)).items()}
    got = jobs.take_back_file(spark, folder).collect()
    assert len(got) == len(want) and {r.order_id: tuple(r[c] for c in VALUES) for r in got} == want


def test_files_of_several_loads_are_taken_back_in_any_order(spark, scratch):
    r = random.Random(2)
    files = {f"shop/{i}.csv": [HEADER, *(f"{r.randrange(12)},c{i},p{n},1,1,2024-02-02" for n in range(4))] for i in range(6)}
    wh = plan.Warehouse(spark, scratch)
    wh.create_tables(_made_orders(spark, 5))
    before = _orders(wh)
    loads = [["shop/3.csv", "shop/1.csv"], ["shop/0.csv", "shop/5.csv"], ["shop/2.csv", "shop/4.csv"]]
    for names in loads:
        lines = lines_df(spark, {n: files[n] for n in names})
        plan.ingest(spark, wh, _listing(lines), lines, AS_OF)
    undone = set()
    for name in ["shop/5.csv", "shop/3.csv", "shop/4.csv", "shop/5.csv", "shop/none.csv"]:
        take_back_file(spark, wh, name)
        undone.add(name)
        want = dict(before)
        for names in loads:
            left = {n: dict(enumerate(files[n], 1)) for n in names if n not in undone}
            want |= {k: tuple(x[c] for c in VALUES) for k, x in bf.dedup(bf.clean_rows(bf.parse_lines(left)[1], AS_OF)).items()}
        assert _orders(wh) == want


def test_a_second_landing_replaces_only_its_own_older_files(spark, scratch):
    landings = plan.Warehouse(spark, scratch).landings

    def land(*rows):
        made = [(n, dt.datetime(2024, 1, 2, hour), feed, None, body) for n, hour, feed, body in rows]
        got = uploads.store_landings(landings, spark.createDataFrame(
            made, "upload_id long, received_at timestamp_ntz, feed string, original_name string, body string"))
        return {(x.source_file[0], x.line_no, x.value, x.upload_id) for x in got.collect()}

    assert land((1, 5, "a", "x\ny"), (2, 5, "b", "z")) == {("a", 1, "x", 1), ("a", 2, "y", 1), ("b", 1, "z", 2)}
    assert land((3, 6, "a", "new"), (4, 4, "b", "older")) == {("a", 1, "new", 3), ("b", 1, "z", 2)}
    assert land((5, 7, "a", "")) == {("b", 1, "z", 2)}
    assert land((6, 6, "a", "late"), (2, 5, "b", "z")) == {("b", 1, "z", 2)}


def test_dates_that_end_in_a_line_feed_are_not_read(spark):
    row = ("1", "c", "p", 1.0, 1.0, "2024-01-05\n")
    orders = spark.createDataFrame([row], "order_id string, customer_id string, product_id string, quantity double, price double, order_date string")
    assert stored.typed_order_table(orders).first().order_date is None
    assert jobs.reports.monthly_revenue(orders).first().month is None
