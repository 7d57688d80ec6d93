"""Profiles of the landing area and of each file's ingest outcome.

These answer operational questions (which files lose rows and why, which
senders change layout, which deliveries are repeats) with keyed
aggregations over the parsed lines; none of them gathers a file in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.dates import date_format_class, file_date
from salesflow.functions.text import strip_ws
from salesflow.operators.clean import cleaned_lines
from salesflow.plans.joins import broadcast_if_small, stage
from salesflow.sources.dialects import file_dialects, missing_columns_text
from salesflow.sources.landing import eligible_csv
from salesflow.sources.lines import parse_order_lines, split_lines

METRIC_COLUMNS = ["source_file", "missing_columns", "rows_read", "bad_lines", "missing_keys",
                  "amounts_defaulted", "dates_defaulted"]


def line_outcomes(split: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Each split data line with cleaned values and its ingest outcome flags."""
    kept = ~F.col("blank") & ~F.col("overlong")
    return cleaned_lines(split, as_of).withColumn("kept", kept)


def file_metrics(dialects: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per-file counts from line outcomes; files without data lines count 0."""
    kept = F.col("kept")
    good = kept & F.col("has_keys")
    counts = outcomes.groupBy("source_file").agg(
        F.count_if(~F.col("blank")).alias("rows_read"),
        F.count_if(~F.col("blank") & F.col("overlong")).alias("bad_lines"),
        F.count_if(kept & ~F.col("has_keys")).alias("missing_keys"),
        F.count_if(good & F.col("amount_defaulted")).alias("amounts_defaulted"),
        F.count_if(good & F.col("date_defaulted")).alias("dates_defaulted"),
    )
    joined = dialects.select("feed", "source_file", missing_columns_text().alias("missing_columns")) \
        .join(counts, "source_file", "left")
    return joined.select(
        "feed", "source_file", "missing_columns",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["rows_read", "bad_lines", "missing_keys", "amounts_defaulted", "dates_defaulted"]],
    )


def file_ingest_metrics(lines: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Per eligible file: missing columns, lines read, rejected and defaulted rows (with feed)."""
    dialects = stage(file_dialects(lines), "dialects")
    outcomes = line_outcomes(split_lines(lines, dialects), as_of)
    return file_metrics(dialects, outcomes)


def reject_rate_by_feed(metrics: DataFrame) -> DataFrame:
    """Per sender: files, lines read, rejects and the share of lines rejected."""
    agg = metrics.groupBy("feed").agg(
        F.count(F.lit(1)).alias("files"),
        *[F.sum(c).cast("bigint").alias(c) for c in ["rows_read", "bad_lines", "missing_keys", "dates_defaulted"]],
    )
    rate = F.when(F.col("rows_read") != 0,
                  (F.col("bad_lines") + F.col("missing_keys")).cast("double") / F.col("rows_read"))
    return agg.select("feed", "files", "rows_read", "bad_lines", "missing_keys", "dates_defaulted",
                      rate.alias("reject_rate"))


def late_arriving_rows(lines: DataFrame, as_of: dt.datetime | str, days: int = 30) -> DataFrame:
    """Cleaned rows dated more than ``days`` before their file's delivery date."""
    rows = cleaned_lines(parse_order_lines(lines), as_of).filter(F.col("has_keys") & ~F.col("date_defaulted"))
    dated = rows.select("source_file", "line_no", "order_id", "order_date",
                        file_date("source_file").alias("file_date"))
    late = F.datediff("file_date", F.to_date("order_date"))
    return dated.filter(F.col("file_date").isNotNull()).select(
        "source_file", "line_no", "order_id", "order_date", "file_date", late.cast("int").alias("days_late")
    ).filter(F.col("days_late") > days)


def date_format_profile(lines: DataFrame) -> DataFrame:
    """Rows per file and written date form, to spot files whose dates default."""
    parsed = parse_order_lines(lines).select("source_file", strip_ws("order_date").alias("_dt"))
    return parsed.groupBy("source_file", date_format_class("_dt").alias("date_format")) \
        .agg(F.count(F.lit(1)).alias("n_rows"))


def feed_header_drift(lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Distinct (delimiter, header) layouts per sender with first and last sighting."""
    d = file_dialects(lines).select("feed", "source_file", "delimiter", "header")
    times = landing_files.select(F.col("path").alias("source_file"), "modified_at")
    return d.join(times, "source_file", "left").groupBy("feed", "delimiter", "header").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("modified_at").alias("first_seen"), F.max("modified_at").alias("last_seen"),
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files whose lines repeat another file's line for line.

    Files are grouped by a fingerprint (line count, total length and two
    order-free sums of 64-bit line hashes that include the line number); each
    member is then checked line by line against the group's first file, so a
    hash collision can never report a false copy.
    """
    h = lines.select(
        "source_file", "line_no", "value",
        F.xxhash64("line_no", "value").cast("decimal(20,0)").alias("h1"),
        F.xxhash64(F.lit("salesflow"), "value", "line_no").cast("decimal(20,0)").alias("h2"),
    )
    prints = h.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.length("value")).alias("chars"),
        F.sum("h1").alias("s1"), F.sum("h2").alias("s2"),
    )
    key = ["lines", "chars", "s1", "s2"]
    groups = prints.groupBy(*key).agg(F.min("source_file").alias("copy_of"), F.count(F.lit(1)).alias("members")) \
        .filter(F.col("members") > 1)
    candidates = stage(prints.join(groups, key).filter(F.col("source_file") != F.col("copy_of"))
                       .select("source_file", "copy_of", "lines"), "copies")
    pairs = broadcast_if_small(candidates.select("source_file", "copy_of"))
    member_lines = lines.select("source_file", "line_no", "value").join(pairs, "source_file")
    originals = broadcast_if_small(candidates.select(F.col("copy_of").alias("source_file")).distinct())
    original_lines = lines.select("source_file", "line_no", "value").join(originals, "source_file", "left_semi") \
        .select(F.col("source_file").alias("copy_of"), "line_no", "value")
    matched = member_lines.join(original_lines, ["copy_of", "line_no", "value"]) \
        .groupBy("source_file", "copy_of").agg(F.count(F.lit(1)).alias("matched"))
    return candidates.join(matched, ["source_file", "copy_of"]) \
        .filter(F.col("matched") == F.col("lines")).select("source_file", "copy_of", "lines")


def landing_volume_by_day(landing_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Objects, bytes, CSV deliveries and lines landed per sender and day."""
    counts = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    objects = landing_files.select(
        "feed", F.to_date("modified_at").alias("day"), "path", "size_bytes",
        (eligible_csv("path") & (F.col("size_bytes") > 0)).alias("csv"),
    )
    joined = objects.join(counts, objects["path"] == counts["source_file"], "left")
    return joined.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.count_if("csv").alias("csv_files"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("lines"),
    )


# SQL (DuckDB dialect): landing volume per sender and day.
LANDING_VOLUME_BY_DAY_SQL = """
WITH n AS (SELECT source_file, COUNT(*) AS n FROM landed_lines GROUP BY source_file)
SELECT f.feed, CAST(f.modified_at AS DATE) AS day, COUNT(*) AS files, SUM(f.size_bytes) AS bytes,
       COUNT(*) FILTER (WHERE ends_with(regexp_extract(f.path, '([^/]*)$', 1), '.csv')
                        AND NOT starts_with(regexp_extract(f.path, '([^/]*)$', 1), '_')
                        AND NOT starts_with(regexp_extract(f.path, '([^/]*)$', 1), '.')
                        AND f.size_bytes > 0) AS csv_files,
       coalesce(SUM(n.n), 0) AS lines
FROM landing_files f LEFT JOIN n ON n.source_file = f.path
GROUP BY 1, 2
"""
