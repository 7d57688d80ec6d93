"""Benchmark passages in a corpus, by a prefix-filtered join of word shingles.

A window is ten consecutive words of a benchmark item. A document can hold it only if it holds each of the
window's shingles, so it is enough to look for the rarest one: the necessary prefix when shingles are ordered by
rarity. Rarity is counted over all documents first; windows with a shingle that no document holds are done with.
Where a prefix shingle stands in a document, its place in the window tells where the window would start; if it
fits there, its words are compared one by one.

Items come in blocks of a bounded number of words, each sent to all tasks, so no document text is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.item_words import item_blocks, words_of
from salesflow.llm.staging import map_rows, staged

WINDOW_WORDS = 10
SHINGLE_WORDS = 4
#: Words of items that are sent to the tasks at once, about 100 bytes each.
BLOCK_WORDS = 500_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_codes(words: list[bytes], width: int) -> np.ndarray:
    """A hash of each run of ``width`` words."""
    from xxhash import xxh3_64_intdigest

    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    out = np.zeros(max(0, len(codes) - width + 1), np.uint64)
    for i in range(width if len(out) else 0):
        out = (out ^ (out >> np.uint64(29))) * FACTOR + codes[i:i + len(out)]
    return out


class ItemWindows:
    """The windows of a block of items and their shingles."""

    def __init__(self, items: list[tuple]):
        self.items = defaultdict(set)
        for item_id, words in items:
            size = min(WINDOW_WORDS, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                self.items[tuple(words[i:i + size])].add(str(item_id))
        self.widths = sorted({min(SHINGLE_WORDS, len(window)) for window in self.items})
        found = [shingle_codes(list(window), min(SHINGLE_WORDS, len(window))) for window in self.items]
        self.shingles = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        self.parts = dict(zip(self.items, found))

    def places(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where known shingles stand in a document, as (positions, numbers of the shingles)."""
        for width in self.widths:
            codes = shingle_codes(words, width)
            if len(codes):
                at = np.minimum(np.searchsorted(self.shingles, codes), len(self.shingles) - 1)
                hit = np.flatnonzero(self.shingles[at] == codes)
                yield hit, at[hit]

    def choose_prefixes(self, counts: np.ndarray) -> None:
        """Keep, for each window that may occur, its rarest shingle and the shingle's place in it."""
        self.prefixes = defaultdict(list)
        for window, codes in self.parts.items():
            numbers = np.searchsorted(self.shingles, codes)
            rarest = int(counts[numbers].argmin())
            if counts[numbers[rarest]]:
                self.prefixes[int(numbers[rarest])].append((rarest, window))
        self.parts = None

    def occurrences(self, words: list[bytes]) -> tuple[list[int], set[str]]:
        """Ranges of words that a window covers (start, end, start, end ...), and the items they come from."""
        ranges, items = set(), set()
        for positions, numbers in self.places(words):
            for position, number in zip(positions.tolist(), numbers.tolist()):
                for offset, window in self.prefixes.get(number, ()):
                    start = position - offset
                    end = start + len(window)
                    if start >= 0 and end <= len(words) and tuple(words[start:end]) == window:
                        ranges.add((start, end))
                        items |= self.items[window]
        return [x for pair in sorted(ranges) for x in pair], items


def shingle_counts(docs: DataFrame, windows) -> dict[int, int]:
    """How many documents hold each of the block's shingles."""

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        own = windows.value
        counts = np.zeros(len(own.shingles), np.int64)
        for (text,) in rows:
            for _, numbers in own.places(words_of(text)):
                counts[np.unique(numbers)] += 1
        yield from ((i, int(counts[i])) for i in np.flatnonzero(counts).tolist())

    counted = map_rows(docs.select("text"), count, "shingle int, n long")
    return {r["shingle"]: r["n"] for r in counted.groupBy("shingle").agg(F.sum("n").alias("n")).collect()}


def find_benchmark_passages(docs: DataFrame, items: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)`` for each row of ``docs(doc_id, text)``.

    A word is hit if it lies in an occurrence of ten consecutive words of an item of ``items(item_id, text)``, or of
    a whole item that is shorter. Null and wordless texts hit nothing. Items that share an item_id count as one, and
    a null item_id is named 'None'. Repeated documents are judged alike.
    """
    context = docs.sparkSession.sparkContext
    key = [F.xxhash64("doc_id", "text").alias("k1"), F.xxhash64("text", "doc_id").alias("k2")]
    source, found = docs.select("doc_id", "text", *key), None
    for block in item_blocks(items.filter("text is not null"), block_words):
        windows = ItemWindows(block)
        sent = context.broadcast(windows)
        counts = np.zeros(len(windows.shingles) + 1, np.int64)
        for shingle, n in shingle_counts(docs, sent).items():
            counts[shingle] = n
        sent.unpersist()
        windows.choose_prefixes(counts)
        sent, whole = context.broadcast(windows), found is None

        def match(rows: Iterator[tuple], sent=sent, whole=whole) -> Iterator[tuple]:
            for doc_id, text, k1, k2 in rows:
                words = words_of(text)
                ranges, names = sent.value.occurrences(words)
                if whole or ranges:
                    yield doc_id, k1, k2, len(words), ranges, sorted(names)

        matched = staged(map_rows(source, match, "doc_id long, k1 long, k2 long, n_words long, ranges array<int>, items array<string>"),
                         "benchmark-hits")
        sent.unpersist()
        if whole:
            found = matched.withColumns({"ranges": F.array("ranges"), "items": F.array("items")})
        else:
            more = matched.dropDuplicates(["k1", "k2"]).select("k1", "k2", F.col("ranges").alias("r"), F.col("items").alias("i"))
            found = found.join(more, ["k1", "k2"], "left").withColumns({
                "ranges": F.array_compact(F.array_append("ranges", F.col("r"))),
                "items": F.array_compact(F.array_append("items", F.col("i")))}).drop("r", "i")

    def report(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, n_words, ranges, items in rows:
            pairs = sorted(pair for flat in ranges for pair in zip(flat[::2], flat[1::2]))
            hit = end = 0
            for start, stop in pairs:
                hit += max(0, stop - max(start, end))
                end = max(end, stop)
            names = sorted({name for block in items for name in block})
            yield doc_id, n_words, hit, len(names), sha256(",".join(names).encode()).hexdigest(), hit > 0

    return map_rows(found.select("doc_id", "n_words", "ranges", "items"), report,
                    "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")
