"""Repeated passages through a compacted de Bruijn graph of word windows.

Windows of 20 words are the edges of the graph. Neighbouring windows share an anchor, the 6-word sequence
in them with the smallest hash; a stretch of windows with one anchor is a path that travels as one row.
Spark brings paths with the same anchor together, where equal windows are found and all but the earliest
marked. Joined by their source coordinates, the marked stretches of a document grow into whole passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.staging import map_rows

WINDOW_WORDS = 20
#: Shorter anchors are shared by more windows, so fewer and longer paths travel.
ANCHOR_WORDS = 6
#: Windows that can share an anchor, one bit each in a row's mask.
SPAN = WINDOW_WORDS - ANCHOR_WORDS + 1
#: Bits for the number of windows in a stretch; it travels in one number with the first window.
COUNT_BITS = SPAN.bit_length()
#: Paths a task remembers to settle copies at once. Only speed depends on it.
REMEMBERED = 200_000
FACTOR, MIXER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def rolled(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` codes."""
    n = len(codes) - width + 1
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * FACTOR + codes[i:i + n]
    out = (out ^ (out >> np.uint64(31))) * MIXER
    return out ^ (out >> np.uint64(29))


def anchored_paths(words: list[bytes]) -> Iterator[tuple[int, int, int, bytes]]:
    """(anchor, first window, number of windows, window hashes) for each stretch with one anchor.

    An anchor is given by 32 bits of its hash. It only brings equal windows together, so unequal anchors may share them.
    """
    from xxhash import xxh3_64_intdigest

    if len(words) < WINDOW_WORDS:
        return
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    anchors = rolled(codes, ANCHOR_WORDS)
    windows = rolled(codes, WINDOW_WORDS)
    at = np.lib.stride_tricks.sliding_window_view(anchors, SPAN).argmin(axis=1) + np.arange(len(windows))
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    ends = np.r_[first[1:], len(windows)]
    packed = windows.tobytes()
    for anchor, a, b in zip(anchors[at[first]].astype(np.uint32).view(np.int32).tolist(), first.tolist(), ends.tolist()):
        yield anchor, a, b - a, packed[8 * a:8 * b]


def mark_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows met before, as (doc_id, first window * 2^SPAN + mask); rows come by anchor, then place."""
    last, seen = None, np.empty(0, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, doc, start, count = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        column = batch.column(4)
        settled = column.is_null().to_numpy(zero_copy_only=False)
        sizes = np.where(settled, 0, count)
        raw = np.frombuffer(b"".join(x for x in column.to_pylist() if x is not None), np.uint64)
        row = np.repeat(np.arange(len(anchor)), sizes)
        offset = np.arange(len(raw)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        group = np.cumsum(np.r_[False, anchor[1:] != anchor[:-1]])
        # The sort is stable, so the earliest of equal windows leads them.
        order = np.lexsort((raw, group[row]))
        new = np.ones(len(raw), bool)
        new[1:] = (np.diff(raw[order]) != 0) | (np.diff(group[row][order]) != 0)
        first = np.empty(len(raw), np.int64)
        first[order] = order[new][np.cumsum(new) - 1]
        place = start[row] + offset
        old = (doc[row] != doc[row[first]]) | (place != place[first])
        if anchor[0] == last:
            old |= (group[row] == 0) & np.isin(raw, seen)
        ending = raw[group[row] == group[-1]]
        seen = np.unique(np.r_[seen, ending] if anchor[-1] == last else ending)
        last = anchor[-1]
        mask = np.where(settled, (1 << count.astype(np.int64)) - 1, 0)
        np.add.at(mask, row[old], np.int64(1) << offset[old])
        hit = mask > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[hit].astype(np.int64)), pa.array((start[hit].astype(np.int64) << SPAN) + mask[hit])],
            names=["doc_id", "piece"])


def repeated_pieces(docs: DataFrame) -> DataFrame:
    """``(doc_id, pieces)``: for each document, its windows that also start earlier, packed by stretch."""

    def paths(rows: Iterator[tuple]) -> Iterator[tuple]:
        known: dict[tuple, tuple] = {}
        for doc_id, text in rows:
            for anchor, start, count, windows in anchored_paths(text.encode().split()):
                path, place, stretch = (anchor, windows), (doc_id, start), (start << COUNT_BITS) + count
                earlier = known.get(path)
                if earlier is not None and earlier < place:
                    # A copy within the task needs no comparison elsewhere; it is dealt out by place.
                    yield hash(place) & 0x7FFFFFFF, doc_id, stretch, None
                    continue
                if len(known) >= REMEMBERED:
                    known.clear()
                known[path] = place
                yield anchor, doc_id, stretch, windows

    known = docs.select("doc_id", "text").dropna()
    found = map_rows(known, paths, "anchor int, doc_id long, stretch long, windows binary")
    found = found.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "stretch").select(
        "anchor", "doc_id", F.shiftright("stretch", COUNT_BITS).cast("int").alias("start"),
        F.col("stretch").bitwiseAND((1 << COUNT_BITS) - 1).cast("int").alias("count"), "windows")
    marked = found.mapInArrow(mark_repeats, "doc_id long, piece long")
    return marked.groupBy("doc_id").agg(F.collect_list("piece").alias("pieces"))


def covered_words(pieces: list[int], n_words: int) -> np.ndarray:
    """Which words of a document its marked windows cover."""
    packed = np.array(pieces, np.int64)
    bits = (packed[:, None] >> np.arange(SPAN)) & 1
    starts = ((packed >> SPAN)[:, None] + np.arange(SPAN))[bits == 1]
    change = np.zeros(n_words + WINDOW_WORDS + 1, np.int64)
    starts = starts[starts + WINDOW_WORDS <= n_words]
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW_WORDS, -1)
    return np.cumsum(change)[:n_words] > 0


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256)`` for each row of ``docs(doc_id, text)``.

    A word goes if a window over it also starts earlier: in a smaller doc_id, or before in the same
    document. Null texts have no words. Rows with a null doc_id are kept whole and don't count as earlier.
    Rows that share a doc_id are taken as one document: copies of a row don't remove each other. With
    ``with_text`` the kept words follow, joined by spaces.
    """

    def keep(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, pieces in rows:
            words = (text or "").encode().split()
            gone = covered_words(pieces, len(words)) if pieces else np.zeros(len(words), bool)
            kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if pieces else b" ".join(words)
            yield (doc_id, len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(),
                   *((kept.decode(),) if with_text else ()))

    joined = docs.select("doc_id", "text").join(repeated_pieces(docs), "doc_id", "left")
    return map_rows(joined, keep, "doc_id long, n_words long, n_removed long, kept_sha256 string"
                    + (", text string" if with_text else ""), rows_out=2_000)
