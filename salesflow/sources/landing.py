"""The landing area: which objects are CSV deliveries.

A delivery is read only if its name (after the last '/') ends in '.csv'
exactly and does not start with '_' or '.'; so '.CSV', '.csv.part' and
editor swap files are left alone. The date in a file name is never needed to
read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.text import basename, col


def eligible_csv(path: Column | str) -> Column:
    """True for a path whose name marks it as a CSV delivery."""
    name = basename(col(path))
    return name.endswith(".csv") & ~name.startswith("_") & ~name.startswith(".")


def discover_landing_files(landing_files: DataFrame) -> DataFrame:
    """Landing objects the ingest reads: CSV names with at least one byte."""
    return (
        landing_files
        .filter(eligible_csv("path") & (F.col("size_bytes") > 0))
        .select("path", "feed", "size_bytes", "modified_at")
    )


def delivery_order(source_file: Column | str = "source_file", line_no: Column | str = "line_no") -> Column:
    """Sort key of a line in delivery order: file name, then path, then line.

    File names start with their delivery date, so this is the order in which
    senders delivered; comparing the struct compares text by code point.
    """
    return F.struct(basename(col(source_file)).alias("name"), col(source_file).alias("path"),
                    col(line_no).alias("line_no"))


# SQL (DuckDB dialect): the CSV deliveries among the landing objects.
DISCOVER_LANDING_FILES_SQL = """
SELECT path, feed, size_bytes, modified_at FROM landing_files
WHERE regexp_extract(path, '([^/]*)$', 1) LIKE '%.csv'
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
  AND size_bytes > 0
"""
