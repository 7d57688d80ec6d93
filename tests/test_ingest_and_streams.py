import datetime as dt
import os
from decimal import Decimal

import brute_force as bf
import pyarrow.parquet as pq
import pytest

from salesflow.operators import profiles
from salesflow.plans import ingest as plan
from salesflow.plans import jobs
from salesflow.plans.store import VersionedTable
from salesflow.tables import read_table

AS_OF = dt.datetime(2025, 1, 1)


def _split_by_file(folder: str, name: str, out: str, key: str, parts: int = 4) -> str:
    """Copy a table into ``parts`` Parquet files, each holding whole groups of ``key``."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    keys = sorted(set(table.column(key).to_pylist()), key=str)
    target = os.path.join(out, name)
    os.makedirs(target, exist_ok=True)
    col = table.column(key).to_pylist()
    for i in range(parts):
        chosen = {k for j, k in enumerate(keys) if j % parts == i}
        mask = [v in chosen for v in col]
        pq.write_table(table.filter(mask), os.path.join(target, f"part-{i:03d}.parquet"))
    return target


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ingest_is_all_or_nothing_and_idempotent(spark, sf01, scratch):
    wh = plan.Warehouse(spark, scratch)
    wh.create_tables(read_table(spark, sf01, "stored_orders"), read_table(spark, sf01, "task_ledger"))
    first = plan.ingest(spark, wh, read_table(spark, sf01, "landing_files"),
                        read_table(spark, sf01, "landed_lines"), AS_OF)
    after_first = _rows(wh.orders.read(), ["order_id", "quantity", "price", "order_date"])
    assert after_first == _rows(jobs.upsert_orders(spark, sf01), ["order_id", "quantity", "price", "order_date"])
    # The ledger now marks every pending file loaded, so a rerun loads nothing new.
    second = plan.ingest(spark, wh, read_table(spark, sf01, "landing_files"),
                         read_table(spark, sf01, "landed_lines"), AS_OF)
    assert second.files == 0 and second.orders_version == first.orders_version == wh.orders.latest()[0]
    assert _rows(wh.orders.read(), ["order_id", "quantity", "price", "order_date"]) == after_first
    assert wh.orders.read(first.orders_version - 1).count() == read_table(spark, sf01, "stored_orders").count()


def test_uncommitted_version_is_invisible(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"))
    table.commit(spark.createDataFrame([(1,)], "x int"))
    # A write that fails before its commit record leaves only an unread folder.
    spark.createDataFrame([(2,)], "x int").write.parquet(os.path.join(scratch, "t", "v=000002-cut"))
    assert [r.x for r in table.read().collect()] == [1]
    assert table.latest()[0] == 1
    assert table.commit(spark.createDataFrame([(3,)], "x int")) == 2 and table.read().first().x == 3


def test_rejects_plus_rows_equal_nonblank_lines(spark, sf01):
    m = profiles.file_ingest_metrics(read_table(spark, sf01, "landed_lines"), AS_OF).collect()
    kept = jobs.clean_order_rows(spark, sf01).count()
    assert sum(r.rows_read for r in m) == kept + sum(r.bad_lines + r.missing_keys for r in m)


def test_redelivered_files_brute_force(spark, data_dir):
    for name in ["sf0.01", "odd"]:
        folder = os.path.join(data_dir, name)
        files: dict[str, dict[int, str]] = {}
        for r in read_table(spark, folder, "landed_lines").collect():
            files.setdefault(r.source_file, {})[r.line_no] = r.value
        groups: dict = {}
        for sf, ls in files.items():
            groups.setdefault(tuple(sorted(ls.items())), []).append(sf)
        want = set()
        for members in groups.values():
            first = min(members, key=lambda s: s.encode())
            want |= {(m, first, len(files[m])) for m in members if m != first}
        got = {tuple(r) for r in jobs.redelivered_files(spark, folder).collect()}
        assert got == want



def test_export_round_trip(spark, data_dir, scratch):
    from salesflow.sinks import files as sinks

    cols = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date"]
    for name in ["sf0.01", "odd"]:
        folder = os.path.join(data_dir, name)
        rows = jobs.clean_order_rows(spark, folder).select(*cols)
        # Made-up odd ids holding the delimiter, quotes and a line break, to exercise quoting.
        extra = spark.createDataFrame(
            [('a,"b"', "c\nd", "p", Decimal("-1.5"), Decimal("0"), dt.datetime(2024, 1, 2, 3, 4, 5, 600))],
            "order_id string, customer_id string, product_id string, quantity decimal(18,4), "
            "price decimal(18,4), order_date timestamp_ntz")
        rows = rows.unionByName(extra)
        path = sinks.write_order_csv(rows, os.path.join(scratch, f"export-{name}"))
        text = [r.value for r in spark.read.text(path).collect()]
        assert text.count(sinks.EXPORT_HEADER) == 1
        assert "-1.5000" in "".join(text) and "2024-01-02 03:04:05.000600" in "".join(text)
        assert _rows(sinks.read_order_csv(spark, path), cols) == _rows(rows, cols)
