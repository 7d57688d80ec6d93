"""Bounded samples of labelled documents for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    allowed: Column | None = None) -> list[tuple[str, int]]:
    """Texts and 0/1 labels of up to ``rows`` documents of each class, picked by a hash of their ids."""
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    known = (known if allowed is None else known.filter(allowed)).select("doc_id", F.col(label).cast("int").alias("label"))
    picked = None
    for value in (0, 1):
        part = known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        picked = part if picked is None else picked.union(part)
    # At most 2 * rows ids of a few bytes are sent.
    found = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").collect()
    return [(row.text or "", row.label) for row in sorted(found, key=lambda r: (r.doc_id, r.text or ""))]
