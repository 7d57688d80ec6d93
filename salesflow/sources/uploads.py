"""Uploads received through the upload endpoint, landed as text lines.

Each upload lands as '<feed>/sales_data_<receive date>.csv'; a later upload
from the same sender on the same day replaces the earlier one. The winner per
landing name is chosen by a keyed aggregation (partial on each partition, so
a busy sender does not overload one task) and its body is split into lines.
Requests recorded twice carry the same upload_id and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.plans.joins import broadcast_if_small, stage
from salesflow.plans.store import VersionedTable


def landing_name(feed: Column | str = "feed", received_at: Column | str = "received_at") -> Column:
    """'<feed or unassigned>/sales_data_<yyyy-MM-dd>.csv'."""
    feed = F.col(feed) if isinstance(feed, str) else feed
    received_at = F.col(received_at) if isinstance(received_at, str) else received_at
    return F.concat(F.coalesce(feed, F.lit("unassigned")), F.lit("/sales_data_"),
                    F.date_format(received_at, "yyyy-MM-dd"), F.lit(".csv"))


def body_lines(body: Column | str) -> Column:
    """``array<string>`` of a body's lines: split at LF, CR before LF removed,
    an empty piece after a final LF dropped."""
    body = F.col(body) if isinstance(body, str) else body
    pieces = F.split(body, "\n", -1)
    n = F.size(pieces)
    cleaned = F.transform(pieces, lambda p, i: F.when(i < n - 1, F.regexp_replace(p, r"\r\z", "")).otherwise(p))
    return F.when(F.element_at(pieces, -1) == "", F.slice(cleaned, 1, n - 1)).otherwise(cleaned)


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """The winning upload per landing name: latest received_at, then upload_id.

    Winners are chosen by id; only their bodies are shuffled, to drop requests recorded twice.
    """
    named = uploads.select(landing_name().alias("source_file"), "received_at", "upload_id", "body")
    winners = named.groupBy("source_file").agg(F.max(F.struct("received_at", "upload_id")).alias("u")) \
        .select("u.upload_id")
    return named.join(winners, "upload_id", "left_semi").dropDuplicates(["upload_id"]) \
        .select("source_file", "received_at", "upload_id", "body")


def upload_lines(latest: DataFrame) -> DataFrame:
    """Lines of uploads that have a landing name.

    Columns: source_file, line_no (from 1), value (unchanged text), upload_id,
    plus receive_date for partitioned writes.
    """
    return latest.select(
        "source_file", "upload_id", F.to_date("received_at").alias("receive_date"),
        F.posexplode(body_lines("body")).alias("p", "value"),
    ).select(
        "source_file", (F.col("p") + 1).cast("bigint").alias("line_no"), "value", "upload_id", "receive_date",
    )


def land_uploads(uploads: DataFrame) -> DataFrame:
    """Lines of the latest upload per landing name."""
    return upload_lines(latest_uploads(uploads))


LANDING_COLUMNS = ["source_file", "line_no", "value", "upload_id", "received_at", "receive_date"]


def store_landings(landings: VersionedTable, uploads: DataFrame) -> DataFrame:
    """Land uploads in a lasting table and return the lines of all files landed there.

    An upload replaces the landed file of its name if it was received later, and touches no other file. A row
    with line_no 0 stands for the upload itself, so one with an empty body replaces its file too.
    """
    latest = latest_uploads(uploads)
    index = latest.select("source_file", F.lit(0).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("value"),
                          "upload_id", "received_at", F.to_date("received_at").alias("receive_date"))
    if landings.latest() is None:
        landings.commit(index.limit(0))
    landed = landings.read().filter("line_no = 0").select("source_file", F.struct("received_at", "upload_id").alias("landed"))
    arrived = latest.join(landed, "source_file", "left").filter(
        F.col("landed").isNull() | (F.struct("received_at", "upload_id") > F.col("landed")))
    arrived = stage(arrived.drop("landed"), "arrived-uploads")
    lines = upload_lines(arrived).join(arrived.select("source_file", "received_at"), "source_file")
    new_index = index.join(arrived.select("upload_id"), "upload_id", "left_semi")
    landings.upsert(lines.select(*LANDING_COLUMNS).unionByName(new_index))
    return landings.read().filter("line_no > 0").select("source_file", "line_no", "value", "upload_id")


def landing_with_uploads(landing_files: DataFrame, lines: DataFrame, uploads: DataFrame,
                         path: str) -> tuple[DataFrame, DataFrame]:
    """(files, lines) of the landing area after all uploads have landed, their part stored under ``path``.

    An upload replaces the whole file of the same name; one with an empty body leaves an empty file.
    """
    spark = uploads.sparkSession
    latest = latest_uploads(uploads)
    latest.select(
        F.col("source_file").alias("path"), F.substring_index("source_file", "/sales_data_", 1).alias("feed"),
        F.octet_length("body").cast("bigint").alias("size_bytes"), F.col("received_at").alias("modified_at"),
    ).write.parquet(f"{path}/files")
    landed = land_uploads(uploads)
    landed.select(F.substring_index("source_file", "/sales_data_", 1).alias("feed"), "source_file", "line_no", "value") \
        .write.parquet(f"{path}/lines")
    new_files, new_lines = spark.read.parquet(f"{path}/files"), spark.read.parquet(f"{path}/lines")
    names = broadcast_if_small(new_files.select("path"))
    files = landing_files.join(names, "path", "left_anti").select(*new_files.columns).unionByName(new_files)
    kept = lines.join(names.withColumnRenamed("path", "source_file"), "source_file", "left_anti")
    return files, kept.select(*new_lines.columns).unionByName(new_lines)


def overwritten_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads replaced by a later upload of the same sender and day.

    Bodies are compared through their SHA-256 digest and length, so only
    small keys travel through the shuffles.
    """
    slim = uploads.select(
        "upload_id", "received_at", landing_name().alias("source_file"),
        F.sha2("body", 256).alias("digest"), F.length("body").alias("n"),
    ).dropDuplicates(["upload_id"])
    last = (
        slim.groupBy("source_file")
        .agg(F.max(F.struct("received_at", "upload_id", "digest", "n")).alias("w"))
        .select("source_file", F.col("w.upload_id").alias("replaced_by"),
                F.col("w.digest").alias("w_digest"), F.col("w.n").alias("w_n"))
    )
    return (
        slim.join(last, "source_file")
        .filter(F.col("upload_id") != F.col("replaced_by"))
        .select(
            "upload_id", "source_file", "received_at", "replaced_by",
            ((F.col("digest") == F.col("w_digest")) & (F.col("n") == F.col("w_n"))).alias("same_body"),
        )
    )


# SQL (DuckDB dialect): uploads replaced by a later same-day upload.
OVERWRITTEN_UPLOADS_SQL = """
WITH u AS (
  SELECT DISTINCT upload_id, received_at, body,
         coalesce(feed, 'unassigned') || '/sales_data_' || strftime(received_at, '%Y-%m-%d') || '.csv' AS source_file
  FROM upload_bodies),
  r AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY received_at DESC, upload_id DESC) AS rn FROM u)
SELECT a.upload_id, a.source_file, a.received_at, w.upload_id AS replaced_by, a.body = w.body AS same_body
FROM r a JOIN r w ON a.source_file = w.source_file AND w.rn = 1
WHERE a.rn > 1
"""
