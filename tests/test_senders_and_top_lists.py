"""Sender profiles, matched headers and daily top lists against plain Python."""

import datetime as dt
import os
import re
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import brute_force as bf
import pytest
from conftest import lines_df
from test_folder_and_repair import VALUES, _landed

from salesflow.operators import senders
from salesflow.plans import jobs
from salesflow.tables import read_table

AS_OF = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def files(spark, folder):
    return _landed(spark, folder)


def test_sender_date_order(spark, folder, files):
    feeds = {(r.source_file, r.line_no): r.feed for r in read_table(spark, folder, "landed_lines").collect()}
    votes = defaultdict(Counter)
    for r in bf.parse_lines(files)[1]:
        own, found = votes[feeds[r["source_file"], r["line_no"]]], re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", (r["order_date"] or "").strip(), re.A)
        if found and 1677 <= int(found[3]) <= 2262:
            a, b, y = found.groups()
            day = bf.file_date(r["source_file"])
            read = {"month_first": bf._mk(y, a, b), "day_first": bf._mk(y, b, a)}
            valid = [k for k, v in read.items() if v]
            near = [k for k in valid if day and 0 <= (day - read[k].date()).days <= 30]
            own["ambiguous"] += len(valid) == 2 and int(a) != int(b)
            if valid:
                own[valid[0] if len(valid) == 1 else "open" if int(a) == int(b) or len(near) != 1 else near[0]] += 1
    want = set()
    for feed, c in votes.items():
        order = "month_first" if c["month_first"] > c["day_first"] else "day_first" if c["day_first"] > c["month_first"] else "undecided"
        want.add((feed, order, c["month_first"], c["day_first"], c["open"], c["ambiguous"] if order == "day_first" else 0))
    assert {tuple(r) for r in jobs.sender_date_order(spark, folder).collect()} == want


def test_unusual_deliveries(spark):
    # Made-up deliveries: ten alike Mondays with one cut and one doubled, small Sundays, and a sender with one file.
    files = {}
    for week in range(10):
        monday = dt.date(2024, 1, 1) + dt.timedelta(weeks=week)
        rows = {3: 2, 7: 45}.get(week, 20 + week % 2)
        files[f"a/sales_data_{monday}.csv"] = ["h", *["x"] * rows, " "]
        files[f"a/sales_data_{monday - dt.timedelta(1)}.csv"] = ["h", "x"]
    files |= {"a/notes.csv": ["h"] + ["x"] * 99, "a/_sales_data_2024-01-08.csv": ["h", "x"]}
    got = {tuple(r) for r in senders.unusual_deliveries(lines_df(spark, files, "a")).collect()}
    usual = statistics.median([{3: 2, 7: 45}.get(w, 20 + w % 2) for w in range(10)])
    assert got == {("a", dt.date(2024, 1, 22), 2, usual, 0.5, "low"), ("a", dt.date(2024, 2, 19), 45, usual, 0.5, "high")}


def test_partly_repeated_files(spark, folder, files):
    made = dict(files) | {f"{n}.again": {no: v for no, v in lines.items() if no % (len(lines) % 10 + 2)} for n, lines in files.items()}
    texts = {n: {bf.strip_cr(v) for no, v in lines.items() if no > 1 and v.strip()} for n, lines in made.items()}
    names, want = sorted((n for n in texts if texts[n]), key=str.encode), {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            common = len(texts[a] & texts[b])
            if common >= 0.8 * len(texts[a] | texts[b]):
                want[a, b] = (common, common / len(texts[a] | texts[b]))
    lines = spark.createDataFrame([(n, no, v) for n, own in made.items() for no, v in own.items()], "source_file string, line_no long, value string")
    got = {(r.source_file, r.other_file): (r.common_lines, r.similarity) for r in senders.partly_repeated_files(lines).collect()}
    assert got.items() <= want.items() and len(got) >= 0.98 * len(want) > 0


def test_misspelt_headers_supply_their_columns(spark):
    lines = lines_df(spark, {
        "s/a.csv": ["Order ID,custmer_id,product_id,Prce,quantty,orderdate,price2", "1,c,p,2.5,3,2024-01-02,9"],
        "s/b.csv": ["order_id;customer_id;product_id;price;Price;date", "2;c;p;4;5;2024-01-02"],
        "s/c.csv": ["id,customer,product_id", "3,c,p"]})
    got = {r.order_id: (r.price, r.quantity, r.order_date) for r in jobs.rebuild_with_matched_headers(spark, lines, AS_OF).collect()}
    day = dt.datetime(2024, 1, 2)
    # "price2" and "Prce" are one letter from "price"; the earlier name gets it.
    assert got == {"1": (Decimal("2.5"), 3, day), "2": (4, 0, AS_OF)}


def test_top_lists_by_delivery_day(spark, folder, files):
    rows = [r for r in bf.clean_rows(bf.parse_lines(files)[1], AS_OF) if bf.file_date(r["source_file"])]
    table = {r.order_id: tuple(r[c] for c in VALUES) for r in jobs.typed_order_table(spark, folder).collect()}
    by_day, best, want = defaultdict(list), {}, set()
    for r in rows:
        by_day[bf.file_date(r["source_file"])].append(r)
    for day in sorted(by_day):
        for r in by_day[day]:
            if r["order_id"] not in best or bf.delivery_key(r) > bf.delivery_key(best[r["order_id"]]):
                best[r["order_id"]] = r
                table[r["order_id"]] = tuple(r[c] for c in VALUES)
        for section, key, revenue in ((1, 0, True), (2, 1, False), (3, 1, True), (4, 0, False)):
            totals = {}
            for row in table.values():
                value = row[2] if not revenue else None if None in row[2:4] else row[2] * row[3]
                old = totals.setdefault(row[key], None)
                totals[row[key]] = old if value is None else (old or 0) + value
            order = sorted(totals, key=lambda k: (totals[k] is None, -(totals[k] or 0), k is not None, (k or "").encode()))
            want |= {(day, section, i + 1, k, totals[k] if totals[k] is None else float(totals[k])) for i, k in enumerate(order[:5])}
    got = [tuple(r) for r in jobs.top_lists_by_delivery_day(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
