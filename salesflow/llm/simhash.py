"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

Fingerprints are leaves of a binary trie. The join walks pairs of trie nodes together, adds up the
levels at which they part, and drops a pair once it has spent the allowed number of differing bits.
To spread the walk, 64 levels are cut into five blocks: two fingerprints within three bits agree on at
least two whole blocks. So for each of the ten pairs of blocks, Spark groups the fingerprints that agree
there, and each group's subtrie is walked with the full budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.components import connected_components
from salesflow.llm.staging import map_rows, staged

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Node pairs walked at once; larger fronts are walked in halves.
FRONT = 500_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of the XXH64 values of all word shingles; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words \
        else [b" ".join(words)]
    ones = np.zeros(64, np.int64)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    for at in range(0, n, 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def blocks(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of ``max_bits + 2`` blocks that tile 64 bits."""
    ends = np.linspace(0, 64, max_bits + 3).astype(int)
    return [(int(a), int(b - a)) for a, b in zip(ends, ends[1:])]


def walk_tries(group: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of values that share a group and differ in at most ``max_bits`` bits.

    Rows are sorted by group, then value (unsigned), without repeats. A node is a range of rows.
    """
    n = len(value)
    edge = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
    wide = np.diff(edge) > 1
    lo, hi = edge[:-1][wide], edge[1:][wide]
    stack = [(63, lo, hi, lo, hi, np.zeros(len(lo), np.int8))]
    out_a, out_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    ones_at: dict[int, np.ndarray] = {}

    def ones(level: int) -> np.ndarray:
        if level not in ones_at:
            bit = ((value >> np.uint64(level)) & np.uint64(1)).astype(np.int32)
            ones_at[level] = np.r_[np.int32(0), np.cumsum(bit, dtype=np.int32)]
        return ones_at[level]

    while stack:
        level, a0, a1, b0, b1, spent = stack.pop()
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            a, b = a0[single], b0[single]
            near = np.bitwise_count(value[a] ^ value[b]) <= max_bits
            out_a.append(a[near & (a != b)])
            out_b.append(b[near & (a != b)])
            a0, a1, b0, b1, spent = (x[~single] for x in (a0, a1, b0, b1, spent))
        if not len(a0):
            continue
        if len(a0) > FRONT:
            half = len(a0) // 2
            stack += [(level, *(x[part] for x in (a0, a1, b0, b1, spent))) for part in (slice(half), slice(half, None))]
            continue
        c = ones(level)
        am, bm = a1 - (c[a1] - c[a0]), b1 - (c[b1] - c[b0])
        same, apart = a0 == b0, spent < max_bits
        apart_two = apart & ~same
        nodes = [np.concatenate(x) for x in (
            (a0, am, a0[apart], am[apart_two]), (am, a1, am[apart], a1[apart_two]),
            (b0, bm, bm[apart], b0[apart_two]), (bm, b1, b1[apart], bm[apart_two]),
            (spent, spent, spent[apart] + 1, spent[apart_two] + 1))]
        full = (nodes[1] > nodes[0]) & (nodes[3] > nodes[2])
        stack.append((level - 1, *(x[full] for x in nodes)))
    return np.concatenate(out_a), np.concatenate(out_b)


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked index with the smallest index it is connected to: as few links with the same components."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, low[a], least)
        np.minimum.at(new, low[b], least)
        new = new[new]
        if (new == low).all():
            linked = np.flatnonzero(low != np.arange(n))
            return linked, low[linked]
        low = new


def near_fingerprints(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all values of ``values(fp)`` within ``max_bits`` of each other.

    Within a group, links between values already connected are left out; components stay the same.
    """
    parts = blocks(max_bits)
    orders = [F.struct(F.lit(k).alias("part"), F.concat_ws("-", *(
        F.shiftrightunsigned("fp", parts[i][0]).bitwiseAND(F.lit((1 << parts[i][1]) - 1)) for i in pair)).alias("top"))
        for k, pair in enumerate(combinations(range(len(parts)), 2))]
    grouped = values.select("fp", F.explode(F.array(*orders)).alias("o")).select(
        F.xxhash64("o.part", "o.top").alias("node"), "fp")
    grouped = grouped.repartition("node").sortWithinPartitions("node")

    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        node, value, last = [], [], None

        def links() -> Iterator[tuple]:
            g, v = np.array(node, np.int64), np.array(value, np.int64).view(np.uint64)
            order = np.lexsort((v, g))
            g, v = g[order], v[order]
            for a, b in zip(*spanning_links(*walk_tries(g, v, max_bits), len(v))):
                yield int(v[a].view(np.int64)), int(v[b].view(np.int64))

        for g, v in rows:
            if len(node) > 100_000 and g != last:
                yield from links()
                node, value = [], []
            node.append(g)
            value.append(v)
            last = g
        yield from links() if node else ()

    return map_rows(grouped, join, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over links of at most ``max_bits`` differing bits.
    Null texts count as empty; texts without words have fingerprint 0. Rows with a null doc_id take part
    and get their component's smallest known id. Repeated rows stay repeated.
    """

    def hashed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            value = fingerprint(text or "", shingle_words)
            yield doc_id, value - (value >> 63 << 64)

    prints = staged(map_rows(docs.select("doc_id", "text"), hashed, "doc_id long, fp long"), "fingerprints")
    values = prints.groupBy("fp").agg(F.min("doc_id").alias("low"))
    parts = connected_components(near_fingerprints(values.select("fp"), max_bits))
    linked = values.join(parts, values.fp == parts.node)
    lowest = linked.groupBy("component").agg(F.min("low").alias("component_id"))
    of_value = linked.join(lowest, "component").select("fp", "component_id")
    of_value = values.join(of_value, "fp", "left").select(
        "fp", F.coalesce("component_id", "low").alias("component_id"))
    return prints.join(of_value, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
