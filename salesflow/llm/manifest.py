"""Merkle manifest of a corpus: one digest for all documents, and a proof for each.

Documents are the leaves. A source has a tree of its own, ordered by doc_id, in which every run of 16
neighbouring nodes has a parent; the sources' roots are the leaves of one more tree. Trees are stored in
blocks of three levels, each built by one task and laid out as a van Emde Boas tree: cut at half its height,
with the top part first and each part below it stored in one piece, cut again in the same way. Construction and
lookup of siblings find nodes by address arithmetic alone. The roots of a level's blocks are the leaves of the
next level's, so a task holds 4096 leaves at most, however large a source is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.staging import map_rows, staged

RUN = 16
BLOCK_HEIGHT = 3
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
RESULT = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
          "verified boolean")


def cells(levels: int) -> int:
    """Number of nodes in a full tree of so many levels."""
    return (RUN ** levels - 1) // (RUN - 1)


def address(levels: int, depth: int, index):
    """Place of the node (or nodes) ``index`` at ``depth`` in a full tree of ``levels`` levels."""
    if levels == 1:
        return index * 0
    top = levels // 2
    if depth < top:
        return address(top, depth, index)
    width = RUN ** (depth - top)
    return cells(top) + index // width * cells(levels - top) + address(levels - top, depth - top, index % width)


def height_of(total: int, most: int) -> int:
    """Height of the blocks at a level with ``total`` nodes: ``most``, or less if one block holds them all."""
    height = 0
    while height < most and RUN ** height < total:
        height += 1
    return height


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def lay_out(leaves: list[bytes], height: int) -> bytes:
    """A block's nodes in storage order; the root comes first."""
    stored = np.zeros((cells(height + 1), 32), np.uint8)
    nodes = np.frombuffer(b"".join(leaves), np.uint8).reshape(-1, 32)
    for depth in range(height, -1, -1):
        stored[address(height + 1, depth, np.arange(len(nodes)))] = nodes
        text, size = nodes.tobytes().hex().encode(), 64 * RUN
        nodes = np.frombuffer(b"".join(sha256(text[i:i + size]).digest() for i in range(0, len(text), size)), np.uint8).reshape(-1, 32)
    return stored.tobytes()


def siblings(stored: bytes, height: int, count: int) -> Iterator[list[tuple[str, str]]]:
    """For each of a block's leaves: the siblings before and after it, then those of its parent, and so on."""
    rows, levels = np.frombuffer(stored, np.uint8).reshape(-1, 32), []
    for depth in range(height, 0, -1):
        levels.append(rows[address(height + 1, depth, np.arange(count))].tobytes().hex())
        count = -(-count // RUN)
    for leaf in range(len(levels[0]) // 64 if levels else count):
        path = []
        for text in levels:
            first = leaf // RUN * RUN
            path.append((text[64 * first:64 * leaf], text[64 * leaf + 64:64 * (first + RUN)]))
            leaf //= RUN
        yield path


def numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """Add each leaf's ``position`` in its ``tree`` and the tree's ``total``, without gathering a tree in one task."""
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    stored = staged(ranged.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "ranked-leaves")
    parts = stored.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                          F.sum("n").over(tree).alias("total"))
    return stored.join(shifts, ["tree", "part"]).withColumn("position", F.col("at") + F.col("shift"))


def grow(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Block tables from the leaves up, and the root of each tree.

    ``nodes`` are (tree, position, total, digest), with the doc_id and the changed digest of a document.
    """

    def build(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (tree, block, total), members in groupby(rows, lambda row: row[:3]):
            _, _, _, _, nodes, ids, changed = zip(*members)
            yield tree, block, total, lay_out(list(nodes), height_of(total, most)), len(nodes), ids, changed

    levels, roots, size = [], None, RUN ** most
    while True:
        dealt = nodes.select("tree", F.floor(F.col("position") / size).alias("block"), "total", "position", "digest", "doc_id", "changed")
        dealt = dealt.repartition("tree", "block").sortWithinPartitions("tree", "block", "position")
        blocks = staged(map_rows(dealt, build, "tree string, block long, total long, cells binary, n int, "
                                 "ids array<long>, changed array<binary>", rows_out=50), "tree-blocks")
        levels.append(blocks)
        tops = blocks.select("tree", F.col("block").alias("position"), F.ceil(F.col("total") / size).alias("total"),
                             F.substring("cells", 1, 32).alias("digest"))
        done = tops.filter("total = 1").select("tree", "digest")
        roots = done if roots is None else roots.union(done)
        nodes = tops.filter("total > 1").withColumns({"doc_id": F.lit(None).cast("long"), "changed": F.lit(None).cast("binary")})
        if nodes.isEmpty():
            return levels, roots


def descend(levels: list[DataFrame], tops: DataFrame, most: int) -> DataFrame:
    """Lowest blocks with their ``path``, the siblings on the way from the block's root to the corpus root.

    ``tops`` gives the path of each tree's own root, and its ``subroot``, which goes along. A path is text: the siblings before and after the node, split
    by '|', one such pair a line.
    """
    size = RUN ** most

    def children(rows: Iterator[tuple]) -> Iterator[tuple]:
        for tree, block, total, stored, n, path, subroot in rows:
            for i, own in enumerate(siblings(stored, height_of(total, most), n)):
                yield tree, block * size + i, "".join(f"{a}|{b}\n" for a, b in own) + path, subroot

    above = None
    for blocks in reversed(levels):
        uppermost = blocks.filter(F.col("total") <= size).join(tops, "tree")
        placed = uppermost if above is None else uppermost.unionByName(
            blocks.filter(F.col("total") > size).join(above, ["tree", "block"]))
        if blocks is levels[0]:
            return placed
        above = staged(map_rows(placed.select("tree", "block", "total", "cells", "n", "path", "subroot"), children,
                                "tree string, block long, path string, subroot binary"), "tree-paths")


def leaf_digest(text: Column) -> Column:
    values = [text if name == "text" else F.col(name).cast("string") for name in FIELDS]
    sized = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*sized), 256))


def corpus_manifest(docs: DataFrame, tampered: Column | None = None, block_height: int = BLOCK_HEIGHT) -> DataFrame:
    """Leaf, roots and checked proof of each row of ``docs(doc_id, source, lang, n_chars, text)``.

    Columns: doc_id, leaf, subroot (of the source), root, proof_sha256 (digest of the siblings on the way up),
    folded_root (recomputed from the leaf and its siblings) and verified. Rows for which ``tampered`` holds are
    checked as if the A-Z of their text had been lower-cased since. Null fields are leaves' fields like any other,
    told apart from empty ones; documents without a source form the first tree. Rows that share a doc_id are
    ordered by their digests. An empty table has no rows.
    """
    changed = F.when(F.lit(False) if tampered is None else tampered, leaf_digest(F.translate("text", ascii_uppercase, ascii_lowercase)))
    tree = F.coalesce(F.concat(F.lit("1"), F.col("source").cast("string")), F.lit("0"))
    leaves = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"),
                                leaf_digest(F.col("text")).alias("digest"), changed.alias("changed")), "leaves")
    if leaves.isEmpty():
        return docs.sparkSession.createDataFrame([], RESULT)
    levels, roots = grow(numbered(leaves, "doc_id", "digest"), block_height)
    sources = staged(roots, "source-roots")
    joint = sources.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.lit(None).cast("long").alias("doc_id"),
                           F.lit(None).cast("binary").alias("changed"))
    joint = staged(numbered(joint, "name"), "source-leaves")
    upper, top = grow(joint, block_height)
    root = bytes(top.first()["digest"]).hex()

    def proofs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block, total, stored, n, path in rows:
            for i, own in enumerate(siblings(stored, height_of(total, block_height), n)):
                yield block * RUN ** block_height + i, "".join(f"{a}|{b}\n" for a, b in own) + path

    placed = descend(upper, joint.select("tree", F.lit("").alias("path"), F.lit(b"").alias("subroot")).limit(1), block_height)
    found = map_rows(placed.select("block", "total", "cells", "n", "path"), proofs, "position long, path string")
    tops = joint.join(found, "position").select(F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"))

    def check(rows: Iterator[tuple]) -> Iterator[tuple]:
        for total, stored, n, ids, changed, path, subroot in rows:
            height = height_of(total, block_height)
            above = [pair.split("|") for pair in path.splitlines()]
            leaves = np.frombuffer(stored, np.uint8).reshape(-1, 32)[address(height + 1, height, np.arange(n))]
            tail = "".join(a + b for a, b in above)
            for doc_id, leaf, other, own in zip(ids, leaves, changed, siblings(stored, height, n)):
                leaf = leaf.tobytes().hex()
                folded = other.hex() if other else leaf
                for a, b in own:
                    folded = digest(a, folded, b)
                for a, b in above:
                    folded = digest(a, folded, b)
                yield (doc_id, leaf, subroot.hex(), root, digest(*(a + b for a, b in own), tail), folded, folded == root)

    lowest = descend(levels, staged(tops, "source-paths"), block_height)
    return map_rows(lowest.select("total", "cells", "n", "ids", "changed", "path", "subroot"), check, RESULT)
