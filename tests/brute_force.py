"""Plain-Python statement of the parsing and cleaning rules, row by row.

Tests run it over small inputs (and the sf0.01 landing tables) and compare
with the Spark jobs; it favours obviousness over speed.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

DELIMITERS = [",", "\t", ";", " ", ":"]
REQUIRED = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date"]
TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
          "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null"}
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def eligible(path: str) -> bool:
    name = path.rsplit("/", 1)[-1]
    return name.endswith(".csv") and not name.startswith("_") and not name.startswith(".")


def strip_cr(s: str) -> str:
    return s[:-1] if s.endswith("\r") else s


def split_quoted(text: str, d: str) -> list[str]:
    """Fields between delimiters; only a quote at a field's start hides delimiters, up to the closing quote."""
    fields, start = [], 0
    while True:
        at = start
        if text[start:start + 1] == '"':
            at += 1
            while at < len(text) and (text[at] != '"' or text[at:at + 2] == '""'):
                at += 2 if text[at] == '"' else 1
        end = text.find(d, at)
        if end < 0:
            return [*fields, text[start:]]
        fields.append(text[start:end])
        start = end + 1


def unquote(f: str | None) -> str | None:
    if f is not None and len(f) >= 2 and f.startswith('"') and f.endswith('"'):
        return f[1:-1].replace('""', '"')
    return f


def dialect(line1: str, delimiter: str | None = None):
    text = strip_cr(line1)
    if text.startswith("﻿"):
        text = text[1:]
    d = delimiter or next((c for c in DELIMITERS if c in text), ",")
    raw = [unquote(f) for f in split_quoted(text, d)]
    header = [f.strip().lower() for f in raw]
    return d, raw, header


def repair(files: dict[str, dict[int, str]]):
    """Files without the separators that pad their lines, and each file's delimiter."""
    repaired, delimiters = {}, {}
    for sf, lines in files.items():
        if 1 in lines:
            d = delimiters[sf] = dialect(strip_cr(lines[1]).rstrip(",;"))[0]
            repaired[sf] = {no: strip_cr(v).rstrip(",;".replace(d, "")) for no, v in lines.items()}
    return repaired, delimiters


def parse_lines(files: dict[str, dict[int, str]], delimiters: dict[str, str] | None = None):
    """{source_file: {line_no: value}} -> (dialects, parsed rows, over-long rejects)."""
    dialects, parsed, rejects = {}, [], []
    for sf, lines in files.items():
        if not eligible(sf) or 1 not in lines:
            continue
        d, raw, header = dialect(lines[1], (delimiters or {}).get(sf))
        dialects[sf] = (d, header, len(header))
        pos = {c: (header.index(c) if c in header else None) for c in REQUIRED}
        for no, value in lines.items():
            if no <= 1:
                continue
            v = strip_cr(value)
            if v.strip() == "":
                continue
            fields = split_quoted(v, d)
            if len(fields) > len(header):
                rejects.append((sf, no, "too_many_fields", v))
                continue
            row = {"source_file": sf, "line_no": no}
            for c in REQUIRED:
                p = pos[c]
                row[c] = unquote(fields[p]) if p is not None and p < len(fields) else None
            parsed.append(row)
    return dialects, parsed, rejects


def clean_id(v: str | None) -> str | None:
    if v is None or v in TOKENS:
        return None
    s = re.sub(r"\s+", "", v)
    return None if s in TOKENS else s


def amount(v: str | None) -> tuple[Decimal, bool]:
    if v is None or v in TOKENS:
        return Decimal("0.0000"), True
    t = v.replace(",", ".").strip().replace(" ", "")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return Decimal("0.0000"), True
    try:
        x = Decimal(t)
    except InvalidOperation:
        return Decimal("0.0000"), True
    if abs(x) >= Decimal(10) ** 14:
        return Decimal("0.0000"), True
    q = x.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal(10) ** 14:
        return Decimal("0.0000"), True
    return q, False


def _mk(y, m, d, hh=0, mi=0, ss=0, us=0):
    try:
        return dt.datetime(int(y), int(m), int(d), int(hh), int(mi), int(ss), int(us))
    except ValueError:
        return None


def read_date(v: str | None) -> dt.datetime | None:
    if v is None or v in TOKENS:
        return None
    t = v.strip()
    out = None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?"
                     r"(Z|[+-][0-9]{2}:[0-9]{2})?)?", t)
    if m:
        y, mo, d, hh, mi, ss, frac, off = m.groups()
        us = int((frac or "").ljust(6, "0")[:6] or 0)
        out = _mk(y, mo, d, hh or 0, mi or 0, ss or 0, us)
        if out is not None and off and off != "Z":
            sign = -1 if off[0] == "-" else 1
            out = out - sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    if out is None and (m := re.fullmatch(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", t)):
        out = _mk(*m.groups())
    if out is None and (m := re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)):
        a, b, y = m.groups()
        out = _mk(y, a, b) or _mk(y, b, a)
    if out is None and (m := re.fullmatch(r"([0-9]{4})([0-9]{2})([0-9]{2})", t)):
        out = _mk(*m.groups())
    if out is None and (m := re.fullmatch(r"([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})", t)):
        mon, d, y = m.groups()
        if mon.lower() in MONTHS:
            out = _mk(y, MONTHS.index(mon.lower()) + 1, d)
    if out is not None and not (1677 <= out.year <= 2262):
        return None
    return out


def clean_rows(parsed: list[dict], as_of: dt.datetime) -> list[dict]:
    out = []
    for r in parsed:
        ids = {c: clean_id(r[c]) for c in ["order_id", "customer_id", "product_id"]}
        if any(v is None for v in ids.values()):
            continue
        q, _ = amount(r["quantity"])
        p, _ = amount(r["price"])
        d = read_date(r["order_date"])
        out.append({"source_file": r["source_file"], "line_no": r["line_no"], **ids,
                    "quantity": q, "price": p, "order_date": d if d is not None else as_of})
    return out


def file_date(sf):
    for m in re.finditer(r"sales_data_([0-9]{4})-([0-9]{2})-([0-9]{2})", sf):
        try:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        except ValueError:
            continue
    return None


def delivery_key(r: dict):
    sf = r["source_file"]
    return (sf.rsplit("/", 1)[-1].encode(), sf.encode(), r["line_no"])


def dedup(rows: list[dict]) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for r in rows:
        cur = best.get(r["order_id"])
        if cur is None or delivery_key(r) > delivery_key(cur):
            best[r["order_id"]] = r
    return best


def month_days(y: int, m: int) -> int:
    return calendar.monthrange(y, m)[1]
