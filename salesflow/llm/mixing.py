"""Mixing sources to target weights with built-in functions only.

Every document gets a hash-random key. Keys fall into equal ranges, sizes are summed by source and range,
and the sums of the ranges before give each range its offset, so running totals need no source in one task.
A source's budget is then met exactly: whole passes over it first, and a last pass up to the word at which
the budget ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
#: Key ranges of a small table; a larger one gets one more for each ``RANGE_ROWS`` documents.
LEAST_RANGES, RANGE_ROWS = 64, 20_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``target`` words for each row of ``sizes(source, source_size)``.

    Sources in code point order (null last) take the weights in turn and share ``share`` times all words
    by weight. No target passes ``most`` times its source; the excess goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    # Sources that reach their limit first come first; the level is what a unit of weight gets after them.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    leveled = (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
               .withColumn("level", (share * F.sum("source_size").over(everything) - before) / open_weight))
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    return leveled.withColumn("reached", reached).select(
        "source", "source_size",
        F.coalesce(F.least("limit", F.col("reached") * F.col("weight")), F.col("limit")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 7) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for each row of ``docs(doc_id, text, source)``.

    Sizes are numbers of words (null texts: 0). ``taken`` counts the words the mix takes from the row,
    repeats included: its words in each whole pass, then those before the end of the budget. The words taken
    from a source sum to its rounded target. Null sources form one source. The same rows give the same mix.
    """
    sized = staged(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("key")), "sizes")
    ranges = LEAST_RANGES + sized.count() // RANGE_ROWS
    sized = sized.withColumn("range", F.pmod(F.shiftrightunsigned("key", 32), F.lit(1 << 31)) * ranges / (1 << 31))
    sized = sized.withColumn("range", F.floor("range"))
    sums = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    starts = starts.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    starts = starts.select(F.col("source").alias("name"), F.col("range").alias("at"), "start", "source_size", "target")

    order = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
    running = sized.withColumn("upto", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = running.join(starts, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("at")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    rest = F.round("target").cast("long") - passes * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("start") + F.col("upto") - F.col("size"))))
    return joined.select("doc_id", "size", "source_size", "target", (passes * F.col("size") + last).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their own columns.

    A source's last document ends at the word where the budget does. Documents without words, which no
    budget counts, stay once. Ids are expected to be unique; rows with a null id go.
    """
    taken = mix_sources(docs, **options).select("doc_id", "size", "taken")
    # The row travels as one column, so no name of its own can clash.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    joined = rows.join(taken, F.col("row.doc_id") == taken["doc_id"])
    left = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.ceil(F.col("taken") / F.col("size")))
    passes = joined.withColumn("pass", F.explode(F.when(left > 0, F.sequence(F.lit(1).cast("long"), left.cast("long")))))
    words = F.col("taken") - (F.col("pass") - 1) * F.col("size")
    start = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)),
                                 F.lit(1), words.cast("int")), "")
    text = F.when((F.col("size") == 0) | (words >= F.col("size")), F.col("row.text")).otherwise(start)
    return passes.select(F.col("row").withField("text", text).alias("row")).select("row.*")
