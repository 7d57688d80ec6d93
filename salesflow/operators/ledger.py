"""The completion ledger: which landed files are loaded, and its upkeep.

A marker's task_name is a stage ('ExtractData', 'TransformData' or
'LoadData'), an underscore and the file's path. A file is loaded once its
'LoadData' marker exists; identity is the path alone, so names match exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.sources.landing import discover_landing_files

# Ingest stages in the order a file passes them.
STAGES = ["ExtractData", "TransformData", "LoadData"]


def markers(ledger: DataFrame) -> DataFrame:
    """Ledger rows with ``stage`` (text before the first '_') and ``path`` (after it, or empty)."""
    has_sep = F.instr("task_name", "_") > 0
    return ledger.select(
        "task_name", "completed_at",
        F.when(has_sep, F.regexp_extract("task_name", r"^([^_]*)_", 1)).otherwise(F.col("task_name")).alias("stage"),
        F.when(has_sep, F.regexp_extract("task_name", r"(?s)^[^_]*_(.*)$", 1)).otherwise("").alias("path"),
    )


def _stages_per_path(ledger: DataFrame) -> DataFrame:
    m = markers(ledger)
    return m.groupBy("path").agg(
        *[F.max(F.col("stage") == s).alias(f"has_{s}") for s in STAGES]
    )


def restart_pending_files(landing_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Eligible landed files without a 'LoadData' marker, with their last stage."""
    files = discover_landing_files(landing_files)
    stages = _stages_per_path(ledger)
    joined = files.join(stages, "path", "left")
    last = (
        F.when(F.coalesce("has_TransformData", F.lit(False)), "TransformData")
        .when(F.coalesce("has_ExtractData", F.lit(False)), "ExtractData")
    )
    return (
        joined.filter(~F.coalesce("has_LoadData", F.lit(False)))
        .select(F.col("path").alias("source_file"), last.alias("last_stage"), "modified_at")
    )


def pending_backlog_by_feed(landing_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per sender: pending deliveries, their bytes, the oldest one, and how many resume a stage."""
    pending = restart_pending_files(landing_files, ledger)
    sizes = landing_files.select(F.col("path").alias("source_file"), "feed", "size_bytes")
    return pending.join(sizes, "source_file").groupBy("feed").agg(
        F.count(F.lit(1)).alias("pending_files"),
        F.sum("size_bytes").cast("bigint").alias("pending_bytes"),
        F.min("modified_at").alias("oldest_pending"),
        F.count("last_stage").alias("resumed_files"),
    )


def marker_time(as_of: dt.datetime | str) -> str:
    """``as_of`` as ledger text: 'yyyy-MM-ddTHH:mm:ss.ffffff'."""
    t = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    return t.strftime("%Y-%m-%dT%H:%M:%S.%f")


def load_markers(loaded_paths: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """All three markers of each loaded path (``source_file``), completed at ``as_of``."""
    return loaded_paths.select(
        F.explode(F.array(*[F.concat(F.lit(f"{s}_"), F.col("source_file")) for s in STAGES])).alias("task_name"),
        F.lit(marker_time(as_of)).alias("completed_at"),
    )


def ledger_orphan_markers(ledger: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Markers naming no listed object, of unknown stage, or loads without earlier stages."""
    m = markers(ledger)
    listed = landing_files.select("path", F.lit(True).alias("listed"))
    stages = _stages_per_path(ledger)
    j = m.join(listed, "path", "left").join(stages, "path", "left")
    issue = (
        F.when(~F.coalesce("listed", F.lit(False)), "orphan")
        .when(~F.col("stage").isin(STAGES), "unknown_stage")
        .when((F.col("stage") == "LoadData")
              & ~(F.coalesce("has_ExtractData", F.lit(False)) & F.coalesce("has_TransformData", F.lit(False))),
              "load_without_earlier")
    )
    return j.select("task_name", "stage", "path", issue.alias("issue")).filter(F.col("issue").isNotNull())


# SQL (DuckDB dialect) for the ledger jobs.
RESTART_PENDING_FILES_SQL = """
WITH files AS (
  SELECT path, modified_at FROM landing_files
  WHERE ends_with(regexp_extract(path, '([^/]*)$', 1), '.csv')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
    AND size_bytes > 0)
SELECT path AS source_file,
       CASE WHEN EXISTS (SELECT 1 FROM task_ledger WHERE task_name = 'TransformData_' || path) THEN 'TransformData'
            WHEN EXISTS (SELECT 1 FROM task_ledger WHERE task_name = 'ExtractData_' || path) THEN 'ExtractData'
       END AS last_stage,
       modified_at
FROM files
WHERE NOT EXISTS (SELECT 1 FROM task_ledger WHERE task_name = 'LoadData_' || path)
"""

LEDGER_ORPHAN_MARKERS_SQL = """
WITH m AS (
  SELECT task_name,
         CASE WHEN strpos(task_name, '_') > 0 THEN substr(task_name, 1, strpos(task_name, '_') - 1)
              ELSE task_name END AS stage,
         CASE WHEN strpos(task_name, '_') > 0 THEN substr(task_name, strpos(task_name, '_') + 1) ELSE '' END AS path
  FROM task_ledger),
  c AS (
  SELECT m.*,
         EXISTS (SELECT 1 FROM landing_files f WHERE f.path = m.path) AS listed,
         EXISTS (SELECT 1 FROM m e WHERE e.path = m.path AND e.stage = 'ExtractData') AS has_e,
         EXISTS (SELECT 1 FROM m t WHERE t.path = m.path AND t.stage = 'TransformData') AS has_t
  FROM m)
SELECT task_name, stage, path,
       CASE WHEN NOT listed THEN 'orphan'
            WHEN stage NOT IN ('ExtractData', 'TransformData', 'LoadData') THEN 'unknown_stage'
            ELSE 'load_without_earlier' END AS issue
FROM c
WHERE NOT listed OR stage NOT IN ('ExtractData', 'TransformData', 'LoadData')
   OR (stage = 'LoadData' AND NOT (has_e AND has_t))
"""

PENDING_BACKLOG_BY_FEED_SQL = f"""
WITH p AS ({RESTART_PENDING_FILES_SQL})
SELECT f.feed, COUNT(*) AS pending_files, SUM(f.size_bytes) AS pending_bytes, MIN(p.modified_at) AS oldest_pending,
       COUNT(p.last_stage) AS resumed_files
FROM p JOIN landing_files f ON f.path = p.source_file
GROUP BY f.feed
"""
