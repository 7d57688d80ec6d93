"""Exact duplicates through a cuckoo-filter index of live text digests.

Digests are dealt over index shards by value. A shard keeps short tags of its live digests in a cuckoo
filter, and the digests themselves in the same buckets. A tag miss proves a digest new; a tag hit is
verified against the bucket's digests. A later copy replaces the one that is live: the old entry is
deleted, the new one inserted. When an insertion finds no room, the filter doubles and is refilled from
the stored digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.staging import map_rows, staged

SLOTS = 4
MAX_MOVES = 200


class CuckooIndex:
    """Live digests with their payloads: ``find``, ``insert`` and ``delete``."""

    def __init__(self, buckets: int = 1024):
        self.resize(buckets, [])

    def resize(self, buckets: int, entries: list[tuple[bytes, object]]) -> None:
        self.mask = buckets - 1
        self.tags = bytearray(2 * SLOTS * buckets)
        self.stored: list[list] = [[] for _ in range(buckets)]
        for digest, payload in entries:
            self.insert(digest, payload)

    def places(self, digest: bytes) -> tuple[bytes, int, int]:
        tag = digest[:2] if digest[:2] != b"\0\0" else b"\0\1"
        first = int.from_bytes(digest[2:10], "little") & self.mask
        return tag, first, self.other(tag, first)

    def other(self, tag: bytes, bucket: int) -> int:
        return bucket ^ (int.from_bytes(tag, "little") * 0x5BD1E995 >> 7) & self.mask

    def tagged(self, tag: bytes, bucket: int) -> bool:
        at = 2 * SLOTS * bucket
        return any(self.tags[i:i + 2] == tag for i in range(at, at + 2 * SLOTS, 2))

    def find(self, digest: bytes):
        """The payload of a live digest, or None."""
        tag, first, second = self.places(digest)
        for bucket in (first, second):
            if self.tagged(tag, bucket):
                for entry in self.stored[bucket]:
                    if entry[0] == digest:
                        return entry[1]
        return None

    def retag(self, bucket: int) -> None:
        tags = b"".join(self.places(entry[0])[0] for entry in self.stored[bucket])
        self.tags[2 * SLOTS * bucket:2 * SLOTS * (bucket + 1)] = tags.ljust(2 * SLOTS, b"\0")

    def delete(self, digest: bytes) -> None:
        _, first, second = self.places(digest)
        for bucket in (first, second):
            kept = [entry for entry in self.stored[bucket] if entry[0] != digest]
            if len(kept) < len(self.stored[bucket]):
                self.stored[bucket] = kept
                self.retag(bucket)
                return

    def insert(self, digest: bytes, payload) -> None:
        """Add a digest that is not live."""
        entry = (digest, payload)
        _, first, second = self.places(digest)
        bucket = first if len(self.stored[first]) < SLOTS else second
        for move in range(MAX_MOVES):
            if len(self.stored[bucket]) < SLOTS:
                self.stored[bucket].append(entry)
                self.retag(bucket)
                return
            out = move % SLOTS
            entry, self.stored[bucket][out] = self.stored[bucket][out], entry
            self.retag(bucket)
            bucket = self.other(self.places(entry[0])[0], bucket)
        self.resize(2 * (self.mask + 1), [*self.entries(), entry])

    def entries(self) -> list[tuple[bytes, object]]:
        return [entry for bucket in self.stored for entry in bucket]


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for each row of ``docs(doc_id, text)``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The largest doc_id of a
    group stays. Rows with a null doc_id count in ``group_size`` and stay only where no id is known.
    Repeated rows are repeated in the result.
    """

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, hashlib.sha256((text or "").encode().lower()).digest()

    digested = staged(map_rows(docs.select("doc_id", "text"), digests, "doc_id long, digest binary"), "digests")

    def combine(rows: Iterator[tuple]) -> Iterator[tuple]:
        # Copies within a stretch of rows travel as one row, so a text that fills the corpus stays small.
        seen: dict[bytes, tuple] = {}
        for doc_id, digest in rows:
            top, n = seen.get(digest, (None, 0))
            seen[digest] = (doc_id if top is None or doc_id is not None and doc_id > top else top, n + 1)
            if len(seen) >= 100_000:
                yield from ((d, *x) for d, x in seen.items())
                seen.clear()
        yield from ((d, *x) for d, x in seen.items())

    def index(rows: Iterator[tuple]) -> Iterator[tuple]:
        live = CuckooIndex()
        for digest, doc_id, n in rows:
            old = live.find(digest)
            if old is not None:
                top, count = old
                live.delete(digest)
                doc_id, n = (top if doc_id is None or top is not None and top > doc_id else doc_id), n + count
            live.insert(digest, (doc_id, n))
        for digest, (doc_id, n) in live.entries():
            if n > 1:
                yield digest, doc_id, n

    combined = map_rows(digested, combine, "digest binary, doc_id long, n long").repartition("digest")
    copies = map_rows(combined, index, "digest binary, keep_id long, group_size long")
    joined = digested.join(copies, "digest", "left")
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select("doc_id", keep.alias("keep_id"), size.alias("group_size"),
                         keep.eqNullSafe(F.col("doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
