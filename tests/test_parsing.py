import contextlib
import datetime as dt
import io
import os
import re
from decimal import Decimal

import brute_force as bf
from conftest import lines_df

from salesflow.operators import clean
from salesflow.sources import dialects, landing, lines
from salesflow.tables import read_table

AS_OF = dt.datetime(2025, 1, 1)


def test_delimiter_priority_and_header_normalisation(spark):
    df = lines_df(spark, {
        "f/a.csv": ["a;b"],
        "f/b.csv": ["a;b,"],
        "f/c.csv": ["a; b"],
        "f/d.csv": ["﻿ Order_ID ;Order ID;Price;price\r"],
        "f/e.csv": ["x|y"],
        "f/_skip.csv": ["a,b"],
        "f/g.CSV": ["a,b"],
    })
    got = {r.source_file: (r.delimiter, r.header, r.width)
           for r in dialects.detect_file_dialects(df).collect()}
    assert got["f/a.csv"] == (";", ["a", "b"], 2)
    assert got["f/b.csv"] == (",", ["a;b", ""], 2)
    assert got["f/c.csv"] == (";", ["a", "b"], 2)
    assert got["f/d.csv"] == (";", ["order_id", "order id", "price", "price"], 4)
    assert got["f/e.csv"] == (",", ["x|y"], 1)
    assert set(got) == {"f/a.csv", "f/b.csv", "f/c.csv", "f/d.csv", "f/e.csv"}


def test_normalized_headers_first_duplicate_supplies(spark):
    df = lines_df(spark, {"f/a.csv": [" Order_ID ,Price,price,order id"]})
    rows = sorted(dialects.normalize_file_headers(df).collect(), key=lambda r: r.position)
    assert [(r.raw_name, r.name, r.supplies) for r in rows] == [
        (" Order_ID ", "order_id", "order_id"), ("Price", "price", "price"),
        ("price", "price", None), ("order id", "order id", None)]


def test_short_long_blank_and_quoted_lines(spark):
    df = lines_df(spark, {"f/a.csv": [
        "order_id,customer_id,product_id",
        "",
        "   ",
        "1,2",
        "1,2,3,4",
        "1,2,3,",
        '1,"2,5",3',
        '"a""b",c,"d"\r',
    ]})
    split = lines.split_lines(df)
    parsed = {r.line_no: (r.order_id, r.customer_id, r.product_id)
              for r in lines.parse_order_lines(df, split).collect()}
    assert parsed == {4: ("1", "2", None), 7: ("1", "2,5", "3"), 8: ('a"b', "c", "d")}
    rejected = {r.line_no: r.value for r in lines.reject_overlong_lines(df, split).collect()}
    assert rejected == {5: "1,2,3,4", 6: "1,2,3,"}


def test_only_a_leading_quote_hides_delimiters(spark):
    df = lines_df(spark, {"f/a.csv": ["order_id,customer_id,product_id", '5 "a,b",c', '"a,""b",c"d,"e']})
    parsed = {r.line_no: (r.order_id, r.customer_id, r.product_id) for r in lines.parse_order_lines(df).collect()}
    assert parsed == {2: ('5 "a', 'b"', "c"), 3: ('a,"b', 'c"d', '"e')}


def test_missing_columns_and_keys(spark):
    # Made-up deliveries: one without customer_id, one with padded tokens.
    df = lines_df(spark, {
        "f/a.csv": ["order_id,product_id,quantity", "1,p,2"],
        "f/b.csv": ["order_id,customer_id,product_id", " NA ,c,p", "None,c,p", "x, ,p", "007, c 1,p"],
    })
    missing = {(r.source_file, r.missing_column) for r in dialects.files_missing_columns(df).collect()}
    assert missing == {("f/a.csv", c) for c in ["customer_id", "price", "order_date"]} | \
        {("f/b.csv", c) for c in ["quantity", "price", "order_date"]}
    rejects = {(r.source_file, r.line_no): r.missing
               for r in clean.rows_missing_keys(lines.parse_order_lines(df)).collect()}
    assert rejects == {("f/a.csv", 2): ["customer_id"], ("f/b.csv", 2): ["order_id"],
                       ("f/b.csv", 4): ["customer_id"]}
    ids = {r.line_no: r.customer_id for r in clean.clean_order_ids(lines.parse_order_lines(df)).collect()
           if r.source_file == "f/b.csv"}
    assert ids[5] == "c1"


def test_amounts(spark):
    vals = ["12,5", " 1 234,5 ", "1,234", "1e3", "-2", "1.234,56", "$5", "2f", "inf", None, "00.0",
            "0.00005", "-0.00005", "1e14", "99999999999999", "NA", ".5", "5.", "1e-9999", "1e9999"]
    df = spark.createDataFrame([("f/a.csv", i, v, v) for i, v in enumerate(vals)],
                               "source_file string, line_no bigint, quantity string, price string")
    got = {r.line_no: (r.quantity, r.quantity_defaulted) for r in clean.parse_order_amounts(df).collect()}
    for i, v in enumerate(vals):
        assert got[i] == bf.amount(v), (v, got[i])
    assert got[0] == (Decimal("12.5000"), False)
    assert got[2] == (Decimal("1.2340"), False)


def test_dates(spark):
    vals = ["2020-03-04", "2020/3/4", "3/4/2020", "20200304", "Mar 4, 2020", "25/4/2020",
            "2020-03-31T23:00:00-05:00", "2020-02-30", "2020-03-04;;", "9999-01-01", None, "TBD", "",
            "2024-02-29 12:30", "2024-02-29T12:30:45.1234567", "2024-01-01Z", "2024-01-01T00:00Z",
            " 2023-05-06 ", "13/13/2020", "1600-01-01", "mar 4, 2020", "NA"]
    df = spark.createDataFrame([("f/a.csv", i, v) for i, v in enumerate(vals)],
                               "source_file string, line_no bigint, order_date string")
    got = {r.line_no: (r.order_date, r.date_defaulted) for r in clean.parse_order_dates(df, AS_OF).collect()}
    for i, v in enumerate(vals):
        want = bf.read_date(v)
        assert got[i] == ((want, False) if want is not None else (AS_OF, True)), (v, got[i])
    assert got[6][0] == dt.datetime(2020, 4, 1, 4, 0)
    assert got[5][0] == dt.datetime(2020, 4, 25)


def _files_of(spark, folder):
    rows = read_table(spark, folder, "landed_lines").select("source_file", "line_no", "value").collect()
    files: dict[str, dict[int, str]] = {}
    for r in rows:
        files.setdefault(r.source_file, {})[r.line_no] = r.value
    return files


def _check_against_brute_force(spark, folder):
    files = _files_of(spark, folder)
    want_dialects, want_parsed, want_rejects = bf.parse_lines(files)
    landed = read_table(spark, folder, "landed_lines")

    got_d = {r.source_file: (r.delimiter, r.header, r.width)
             for r in dialects.detect_file_dialects(landed).collect()}
    assert got_d == {k: (d, h, w) for k, (d, h, w) in want_dialects.items()}

    split = lines.split_lines(landed)
    got_p = {(r.source_file, r.line_no): r.asDict() for r in lines.parse_order_lines(landed, split).collect()}
    assert got_p == {(r["source_file"], r["line_no"]): r for r in want_parsed}

    got_r = {(r.source_file, r.line_no, r.reason, r.value)
             for r in lines.reject_overlong_lines(landed, split).collect()}
    assert got_r == set(want_rejects)

    parsed = lines.parse_order_lines(landed)
    got_c = {(r.source_file, r.line_no): r.asDict() for r in clean.clean_order_rows(parsed, AS_OF).collect()}
    want_c = {(r["source_file"], r["line_no"]): r for r in bf.clean_rows(want_parsed, AS_OF)}
    assert got_c.keys() == want_c.keys()
    bad = [k for k in want_c if got_c[k] != want_c[k]]
    assert not bad, [(got_c[k], want_c[k]) for k in bad[:5]]


def test_parsing_matches_brute_force_sf001(spark, sf01):
    _check_against_brute_force(spark, sf01)


def test_parsing_matches_brute_force_odd(spark, data_dir):
    _check_against_brute_force(spark, os.path.join(data_dir, "odd"))


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_parse_plan_stays_in_the_jvm(spark, sf01):
    landed = read_table(spark, sf01, "landed_lines")
    plan = plan_text(clean.clean_order_rows(lines.parse_order_lines(landed), AS_OF))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "GreaterThan(line_no,1)" in plan and "ReadSchema: struct<source_file:string,line_no:bigint,value:string>" in plan


def test_stored_dates_and_months(spark):
    from salesflow.functions.dates import month_of_text, stored_order_date

    vals = ["2024-01-31 10:11:12", "2024-01-31 10:11:12.123456", "2024-01-31", "2024-02-30 00:00:00",
            "2024-01-31 24:00:00", "2024-01-31 10:61:00", "2024-01-31T10:11:12", "2024-1-31", None,
            "2024-01-31 10:11:12.1234567", " 2024-01-31"]
    df = spark.createDataFrame([(v,) for v in vals], "order_date string")
    got = [(r.d, r.m) for r in df.select(stored_order_date("order_date").alias("d"),
                                         month_of_text("order_date").alias("m")).collect()]
    assert got == [
        (dt.datetime(2024, 1, 31, 10, 11, 12), "2024-01"),
        (dt.datetime(2024, 1, 31, 10, 11, 12, 123456), "2024-01"),
        (dt.datetime(2024, 1, 31), "2024-01"),
        (None, None),
        (None, "2024-01"),
        (None, "2024-01"),
        (None, "2024-01"),
        (None, None),
        (None, None),
        (None, "2024-01"),
        (None, None),
    ]


def test_delivery_is_told_by_what_follows_the_last_slash(spark):
    # Made-up paths, some with line breaks.
    names = {"a.csv": True, "x/a.csv": True, "x//a.csv": True, "x.csv/a": False, "x.csv/": False, "_x/a.csv": True,
             "x/_a.csv": False, "x/.a.csv": False, "x\n/_a.csv": False, "x/a.csv\n": False, "": False}
    paths = spark.createDataFrame([(name,) for name in names], "path string")
    assert dict(map(tuple, paths.select("path", landing.eligible_csv("path")).collect())) == names


def test_cleaning_stays_small_enough_to_be_compiled(spark, capsys):
    # The JVM interprets methods of more than 8000 bytes for every row.
    df = lines_df(spark, {"f/a.csv": ["order_id,customer_id,product_id,quantity,price,order_date", "1,2,3,4,5,2024-01-01"]})
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        clean.clean_order_rows(lines.parse_order_lines(df), AS_OF).explain(mode="codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_lines_are_split_once_and_cleaned_by_compiled_code(spark):
    df = lines_df(spark, {"f/a.csv": ["order_id,customer_id,product_id,order_date", "1,c,p,2024-05-06"]})
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        clean.clean_order_rows(lines.parse_order_lines(df), AS_OF).explain()
    plan = out.getvalue()
    assert "Generate" not in plan and plan.count("regexp_extract_all(") == 1
