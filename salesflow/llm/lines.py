"""Near-duplicate lines by a segment-partition edit join, with built-in functions only.

Two lines of five words or more are near copies if one edit turns one into the other: a word inserted, deleted or
replaced by another. A line is cut into four segments. The edit lies in one of them, so near copies agree in the
other three: the index holds, for each line, what lies around each segment, with the line's length, and lines probe
it for their own length and the next shorter one. Only lines that meet another there are cut again, down to single
words. Lines that agree but for one word form a group, in which each line is compared with the earliest place alone,
so a large group makes no more pairs than it has lines. A banded bit-parallel edit distance verifies them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.text import with_computed
from salesflow.llm.staging import staged

EDITS = 1
SEGMENTS = 4
#: One edit is a fifth of so many words; shorter lines count as copies only if they are equal.
LEAST_WORDS = 5


def document_lines(docs: DataFrame) -> DataFrame:
    """``(at, line)``: the lines with a word, ``at`` numbering them by doc_id, then place."""
    lines = docs.filter("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("no", "line"))
    lines = lines.filter(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    at = F.col("doc_id").cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + F.col("no")
    return lines.select(at.cast("decimal(38,0)").alias("at"), "line")


def words_of(line: str) -> Column:
    return F.split(F.btrim(F.col(line), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")


def borders(length: Column, segment: int | Column, longer: int | Column) -> tuple[Column, Column, Column]:
    """Length, start and end of a segment, as cut from a line ``longer`` words shorter that lacks words of the segment."""
    own = length - longer
    start, end = (F.floor(own * k / SEGMENTS).cast("int") for k in (segment, segment + 1))
    return own, start, end + longer


def around(words: Column, start: Column, end: Column) -> list[Column]:
    """The words before and after a segment."""
    return [F.slice(words, F.lit(1), start), F.slice(words, end + 1, F.greatest(F.size(words) - end, F.lit(0)))]


def within_edits(a: Column, b: Column, edits: int = EDITS) -> Column:
    """Whether at most ``edits`` edits turn ``a`` into ``b``, both arrays of characters.

    For each number of edits, a word of bits says which diagonals of the edit matrix are reachable. Each
    character of ``b`` updates all diagonals of the band at once.
    """
    width, one = 2 * edits + 1, F.lit(1)
    full = (1 << width) - 1

    def step(state: Column, j: Column) -> Column:
        equal = F.lit(0)
        for d in range(width):
            same = F.get(a, j - edits + d) == F.get(b, j)
            equal = equal.bitwiseOR(F.when((j - edits + d >= 0) & same, F.lit(1 << d)).otherwise(F.lit(0)))
        rows = []
        for e in range(edits + 1):
            row = state[f"e{e}"].bitwiseAND(equal)
            if e:
                below = state[f"e{e - 1}"]
                row = row.bitwiseOR(below).bitwiseOR(F.shiftright(below, 1)).bitwiseOR(F.shiftleft(rows[-1], 1))
            rows.append(row.bitwiseAND(F.lit(full)))
        return F.struct(*(row.alias(f"e{e}") for e, row in enumerate(rows)))

    start = F.struct(*(F.lit(sum(1 << edits + d for d in range(e + 1))).alias(f"e{e}") for e in range(edits + 1)))
    end = F.aggregate(F.sequence(F.lit(0), F.size(b) - 1), start, step)[f"e{edits}"]
    gap = F.size(a) - F.size(b)
    return (F.abs(gap) <= edits) & (F.shiftrightunsigned(end, 0).bitwiseAND(
        F.element_at(F.array(*(F.lit(1 << d) for d in range(width))), F.least(F.greatest(gap + edits, F.lit(0)), F.lit(width - 1)) + one)) > 0)


def one_word_keys(close: DataFrame) -> DataFrame:
    """Keys under which a line meets those that differ from it by one word of a segment, as ``(at, role, key)``.

    Role 0 goes with itself: lines without the word at one place. Roles 1 and 2 go with each other: a line as it
    is, and longer ones without one word.
    """
    own, start, end = borders(F.size("words"), F.col("segment"), F.col("longer"))
    # What the keys of a segment share is computed once, not for each word.
    shared = with_computed(close, own=own, part=F.slice("words", start + 1, end - start),
                           outside=F.xxhash64(own, start, *around(F.col("words"), start, end))).select("at", "longer", "own", "part", "outside")
    part = F.col("part")

    def without(i: Column) -> Column:
        return F.concat(F.slice(part, F.lit(1), i), F.slice(part, i + 2, F.size(part)))

    def key(role: int, *values: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), F.xxhash64(F.lit(min(role, 1)), F.col("outside"), *values).alias("key"))

    places = F.sequence(F.lit(0), F.size(part) - 1)
    none = F.array().cast("array<struct<role:int,key:bigint>>")
    replaced = F.when(F.col("own") >= LEAST_WORDS, F.transform(places, lambda i: key(0, i, without(i)))).otherwise(none)
    keys = F.when(F.col("longer") == 0, F.concat(replaced, F.array(key(1, part)))).otherwise(F.transform(places, lambda i: key(2, without(i))))
    return shared.select("at", F.explode(keys).alias("k")).select("at", "k.*")


def near_lines(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``at`` of each distinct line with a near copy at an earlier place."""
    def keys(kind: str, longer: int) -> DataFrame:
        rows = classes.filter(F.col("length") >= LEAST_WORDS - 1 + longer)
        slots = F.posexplode(F.array(*(f"{kind}{k}" for k in range(SEGMENTS)))).alias("segment", "key")
        return rows.select("id", slots).select("id", (F.col("segment") + longer * SEGMENTS).cast("tinyint").alias("slot"), "key")

    # The index travels as short rows. Keys that several lines share grow with the corpus, so they aren't broadcast.
    index = keys("own", 0).union(keys("longer", 1))
    met = index.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key").hint("merge")
    close = index.join(met, "key", "left_semi").select("id", "slot").distinct()
    close = staged(close.join(classes.select("id", "at").hint("merge"), "id").select(
        "at", F.floor(F.col("slot") / SEGMENTS).cast("int").alias("longer"), (F.col("slot") % SEGMENTS).cast("int").alias("segment")), "close-lines")

    def texts(places: DataFrame) -> DataFrame:
        # The text moves once; the places grow with the corpus, so they aren't broadcast.
        found = document_lines(docs).join(places.hint("merge"), "at", "left_semi")
        return found.dropDuplicates(["at"]).select("at", words_of("line").alias("words"))

    words = staged(texts(close.select("at").distinct()), "close-texts")
    cut = staged(one_word_keys(close.join(words, "at")), "word-keys")
    lows = {role: F.min(F.when(F.col("role") == role, F.col("at"))) for role in range(3)}
    firsts = cut.groupBy("key").agg(F.min("at").alias("low"), F.max("at").alias("high"), *(c.alias(f"low{r}") for r, c in lows.items())) \
        .filter("low < high")
    early = F.when(F.col("role") == 0, F.col("low0")).when(F.col("role") == 1, F.col("low2")).otherwise(F.col("low1"))
    pairs = cut.join(firsts, "key").select(F.col("at").alias("late"), early.alias("early")).filter("early < late").distinct()
    late = words.select(F.col("at").alias("late"), F.col("words").alias("a"))
    early = words.select(F.col("at").alias("early"), F.col("words").alias("b"))
    found = pairs.join(late, "late").join(early, "early").filter(within_edits(F.col("a"), F.col("b")))
    return found.select(F.col("late").alias("at")).distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, removed)``: numbers (from 0) of the lines that repeat an earlier line, or nearly do."""
    lines = document_lines(docs.select("doc_id", "text"))
    name = [F.xxhash64("line").alias("name"), F.xxhash64(F.lit(1), "line").alias("name2")]
    split = lines.select("at", *name, words_of("line").alias("words")).withColumn("length", F.size("words"))
    keys = {}
    for kind, longer in (("own", 0), ("longer", 1)):
        for k in range(SEGMENTS):
            own, start, end = borders(F.col("length"), k, longer)
            keys[f"{kind}{k}"] = F.xxhash64(F.lit(k), own, *around(F.col("words"), start, end))
    coded = split.select("at", "name", "name2", "length", *(c.alias(k) for k, c in keys.items()))
    classes = staged(coded.groupBy("name", "name2").agg(
        F.min("at").alias("at"), F.count("*").alias("n"), F.min("length").alias("length"), *(F.min(k).alias(k) for k in keys)).withColumn(
            "id", F.monotonically_increasing_id()), "lines")
    near = near_lines(docs, classes).withColumn("near", F.lit(True))
    firsts = classes.select("name", "name2", F.col("at").alias("first"), "n").join(
        near.withColumnRenamed("at", "first"), "first", "left").filter("n > 1 or near")
    gone = lines.select("at", *name).join(firsts.hint("merge"), ["name", "name2"]).filter("near or at <> first")
    base = F.lit(1 << 32).cast("decimal(10,0)")
    doc_id = F.floor(F.col("at") / base)
    return gone.select(doc_id.cast("long").alias("doc_id"), (F.col("at") - doc_id * base).cast("int").alias("no")).groupBy(
        "doc_id").agg(F.collect_set("no").alias("removed"))


def line_report(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_lines, n_removed, removed)`` for each row of ``docs(doc_id, text)``.

    ``n_lines`` counts lines with a word; ``removed`` lists, in order, the numbers of lines that an earlier
    line (smaller doc_id, then place) equals or nearly equals, judged on the input. Null texts have no
    lines. Rows with a null doc_id lose none and count for none. Rows that share a doc_id are taken as one
    document.
    """
    count = F.size(F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    counted = docs.select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(count).cast("long").alias("n_lines"))
    removed = F.coalesce(F.array_sort("removed"), F.array().cast("array<int>"))
    return counted.join(repeated_lines(docs), "doc_id", "left").select(
        "doc_id", "n_lines", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the lines of ``line_report`` taken out of ``text``; every row and column stays."""
    gone = repeated_lines(docs)
    # The row travels as one column, so no name of its own can clash.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    kept = F.filter(F.split("row.text", "\n"), lambda line, no: ~F.array_contains("removed", no))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    joined = rows.join(gone, F.col("row.doc_id") == gone["doc_id"], "left")
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")
