"""What senders do wrong or differently: their date order, odd days, and deliveries that repeat another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.dates import AB_SLASH, MAX_YEAR, MIN_YEAR, file_date, make_timestamp
from salesflow.functions.text import drop_trailing_cr, is_blank, strip_ws
from salesflow.plans.joins import stage
from salesflow.sources.landing import eligible_csv
from salesflow.sources.lines import split_lines

# Days before its delivery within which an order is usually dated.
USUAL_DELAY = 30

# A file's signature has BANDS parts of BAND_ROWS values; similar files agree in at least one part.
BANDS, BAND_ROWS = 16, 4


def sender_date_order(lines: DataFrame) -> DataFrame:
    """Per sender, whether its dates like 3/4/2024 put the day or the month first, and the evidence for it.

    A date that is valid in one order only is evidence for that order. One that is valid in both counts for the
    order that places it shortly before its delivery, if the other doesn't; else it is ``open``. ``misread`` counts
    the dates that a month-first reading gets wrong.
    """
    rows = split_lines(lines).filter(~F.col("blank") & ~F.col("overlong"))
    text = rows.select("feed", file_date("source_file").alias("delivered"), strip_ws("order_date").alias("text"))
    a, b, year = (F.when(F.col("text").rlike(AB_SLASH), F.get(F.split("text", "/"), i).cast("int")) for i in range(3))
    parts = text.select("feed", "delivered", a.alias("a"), b.alias("b"), F.when(year.between(MIN_YEAR, MAX_YEAR), year).alias("y"))
    read = parts.select("feed", "delivered", make_timestamp(F.col("y"), F.col("a"), F.col("b")).cast("date").alias("month_first"),
                        make_timestamp(F.col("y"), F.col("b"), F.col("a")).cast("date").alias("day_first"))

    def recent(order: str) -> Column:
        return F.coalesce(F.datediff("delivered", order).between(0, USUAL_DELAY), F.lit(False))

    m, d = F.col("month_first"), F.col("day_first")
    vote = F.when(m.isNull() & d.isNull(), None).when(d.isNull(), "month_first").when(m.isNull(), "day_first") \
        .when((m == d) | (recent("month_first") == recent("day_first")), "open") \
        .when(recent("month_first"), "month_first").otherwise("day_first")
    counts = read.select("feed", vote.alias("vote"), F.coalesce(m != d, F.lit(False)).alias("ambiguous")).groupBy("feed").agg(
        *(F.count_if(F.col("vote") == v).alias(v) for v in ("month_first", "day_first", "open")), F.count_if("ambiguous").alias("ambiguous"))
    order = F.when(m > d, "month_first").when(d > m, "day_first").otherwise("undecided")
    return counts.select("feed", order.alias("date_order"), "month_first", "day_first", "open",
                         F.when(d > m, F.col("ambiguous")).otherwise(0).cast("bigint").alias("misread"))


def unusual_deliveries(lines: DataFrame) -> DataFrame:
    """Days on which a sender delivered far fewer or far more rows than it usually does on that weekday.

    What is usual is the median over all the sender's days of that weekday, and their spread the median deviation
    from it, so a few odd days don't shift either.
    """
    data = F.count_if((F.col("line_no") > 1) & ~is_blank("value"))
    files = lines.filter(eligible_csv("source_file")).groupBy("source_file").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("feed"))).alias("feed"), data.alias("rows"))
    days = files.select("feed", file_date("source_file").alias("day"), "rows").dropna().groupBy("feed", "day").agg(F.sum("rows").alias("rows"))
    # At most one row per week and sender in a group.
    alike = Window.partitionBy("feed", F.weekday("day"))
    usual = days.withColumn("usual_rows", F.median("rows").over(alike))
    away = F.abs(F.col("rows") - F.col("usual_rows"))
    known = usual.withColumn("away", away).withColumn("spread", F.median("away").over(alike))
    odd = ((F.col("usual_rows") > 0) & (F.col("rows") * 10 <= F.col("usual_rows"))) \
        | ((F.col("away") > 5 * F.col("spread")) & (F.col("away") * 2 > F.col("usual_rows")))
    return known.filter(odd).select("feed", "day", "rows", "usual_rows", "spread",
                                    F.when(F.col("rows") < F.col("usual_rows"), "low").otherwise("high").alias("issue"))


def partly_repeated_files(lines: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Pairs of files that have most of their distinct line texts in common, whatever their names.

    Each file gets a MinHash signature of its texts: for each of 64 fixed numbers, the text hash nearest to it. Files
    that agree in a part of the signature are compared text by text, so what is reported is exact; of the pairs at the
    limit, one in some thousands isn't compared.
    """
    texts = stage(lines.filter(F.col("line_no") > 1).select("source_file", drop_trailing_cr("value").alias("text"))
                  .filter(~is_blank("text")).distinct(), "file-texts")
    code = F.xxhash64("text")
    marks = [F.min(code.bitwiseXOR(F.xxhash64(F.lit(i)))).alias(f"m{i}") for i in range(BANDS * BAND_ROWS)]
    prints = stage(texts.groupBy("source_file").agg(F.count("*").alias("n"), *marks), "file-signatures")
    parts = [F.xxhash64(F.lit(b), *(f"m{b * BAND_ROWS + i}" for i in range(BAND_ROWS))) for b in range(BANDS)]
    keys = prints.select("source_file", "n", F.explode(F.array(*parts)).alias("key"))
    others = keys.select(F.col("source_file").alias("other_file"), F.col("n").alias("m"), "key")
    # Files whose sizes differ too much can't be similar.
    fits = F.least("n", "m") >= similarity * F.greatest("n", "m")
    pairs = stage(keys.join(others, "key").filter((F.col("source_file") < F.col("other_file")) & fits).drop("key").distinct(), "file-pairs")
    other_texts = texts.withColumnRenamed("source_file", "other_file")
    common = pairs.join(texts, "source_file").join(other_texts, ["other_file", "text"]) \
        .groupBy("source_file", "other_file", "n", "m").agg(F.count("*").alias("common_lines"))
    share = F.col("common_lines") / (F.col("n") + F.col("m") - F.col("common_lines"))
    return common.select("source_file", "other_file", "common_lines", share.alias("similarity")).filter(F.col("similarity") >= similarity)
