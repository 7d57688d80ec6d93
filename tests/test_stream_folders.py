"""Streams over tables that are kept as folders of Parquet files."""

import datetime as dt
import os

import pytest
from conftest import lines_df

from salesflow.plans import jobs
from salesflow.tables import SCHEMAS

HEADER = "order_id,customer_id,product_id,quantity,price,order_date"
NAMES = ["shop/sales_data_2024-03-01.csv", "shop/sales_data_2024-03-02.csv"]

# Made-up orders; the columns and rows that each stream gives for them.
EXPECTED = {
    "ingest_landing_stream": (["order_id", "price"], {("a", 1), ("b", 4), ("c", 5)}),
    "stream_land_uploads": (["value", "upload_id"], {("new", 2)}),
    "stream_file_metrics": (["source_file", "rows_read", "missing_keys"], {(name, 2, 1) for name in NAMES}),
    "stream_landing_volume": (["files", "lines"], {(2, 6)}),
    "stream_partial_files": (["order_id", "price"], {("b", 4), ("c", 5)}),
    "stream_monthly_revenue": (["month", "total_revenue"], {("2024-02", 1), ("2024-03", 13)}),
    "stream_reject_lines": (["source_file", "line_no", "reason"], {(name, 3, "missing_key") for name in NAMES}),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    day = dt.datetime(2024, 3, 1)
    tables = {
        "landing_files": [(name, "shop", 90, day) for name in NAMES],
        "stored_orders": [("a", "x", "p", 1.0, 1.0, "2024-02-01"), ("b", "x", "p", 1.0, 1.0, "2024-02-01")],
        "upload_bodies": [(1, day, "shop", "first.csv", "old"), (2, day, "shop", "second.csv", "new")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).repartition(2).write.parquet(os.path.join(root, f"{name}.parquet"))
    for name, row in zip(NAMES, ["b,x,p,2,4,2024-03-01", "c,y,p,1,5,2024-03-02"]):
        part = lines_df(spark, {name: [HEADER, row, ",y,p,1,1,2024-03-02"]})
        part.coalesce(1).write.mode("append").parquet(os.path.join(root, "landed_lines.parquet"))
    return root


@pytest.mark.parametrize("name", EXPECTED)
def test_stream_reads_every_file_of_a_table_folder(spark, folder, name):
    columns, want = EXPECTED[name]
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).select(*columns).collect()]
    assert len(got) == len(want) and set(got) == want
