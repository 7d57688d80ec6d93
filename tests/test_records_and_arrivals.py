"""Records that span lines, and files that reach a stream late, out of order or in pieces."""

import datetime as dt
import os
import random

import brute_force as bf
import pytest
from test_folder_and_repair import HEADER, _write

from salesflow.plans import jobs
from salesflow.tables import read_table

AS_OF = dt.datetime(2025, 1, 1)


def split_records(text, delimiter):
    """{number of first line: record} of the text after a header, read character by character."""
    out, start, line, i, quoted, begins = {}, 0, 2, 0, False, True
    first = 2
    while i < len(text):
        c = text[i]
        if quoted and text[i:i + 2] == '""':
            i += 1
        elif quoted and c == '"':
            quoted = False
        elif not quoted and c == '"' and begins:
            quoted = True
        begins = not quoted and c == delimiter
        if c == "\n":
            line += 1
            if not quoted:
                out[first] = text[start:i]
                start, first, begins = i + 1, line, True
        i += 1
    if start < len(text):
        out[first] = text[start:]
    return out


def as_orders(rows):
    return {r["order_id"]: r if isinstance(r, dict) else r.asDict() for r in rows}


def test_folder_stream_takes_files_in_any_order(spark, scratch):
    r = random.Random(6)
    files = {f"shop/{n:02d}.csv": [HEADER, *(f"{r.randrange(20)},c{n},p,1,1,2024-02-02" for _ in range(5))] for n in range(9)}
    names, folder = r.sample(sorted(files), 9), os.path.join(scratch, "files")
    for step in range(3):
        arrived = names[:3 * step + 3]
        _write(folder, {n: files[n] for n in names[3 * step:3 * step + 3]})
        os.utime(os.path.join(folder, arrived[-1]), (10 ** 9, 10 ** 9))  # an old file that arrives late
        got = as_orders(jobs.stream_csv_folder(spark, folder, os.path.join(scratch, "table")).collect())
        lines = {n: dict(enumerate(files[n], 1)) for n in arrived}
        assert got == bf.dedup(bf.clean_rows(bf.parse_lines(lines)[1], AS_OF))
