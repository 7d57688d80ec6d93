"""The batch ingest: landing area to order table, all or nothing.

One run:

1. lists pending deliveries (eligible, non-empty, no 'LoadData' marker) and
   commits that list;
2. reads their lines, detects each file's dialect and parses every line;
3. stages the cleaned lines once as Parquet, which cuts the lineage so a lost
   executor never re-parses the whole landing area and every later output
   reads the same rows;
4. writes rejects (over-long lines, missing ids), the audit log, the orders as
   they were before the load, and the per-file metrics;
5. deduplicates the batch by order id and upserts it into the order table,
   committed as a new version;
6. only then records the completion markers, as a new ledger version.

A rerun finds no pending files and changes nothing. A run that was stopped can
simply be repeated: its list of files and its run time are kept until its
markers are committed, so the repeat finishes exactly that list, overwrites the
run's own rejects, audit rows and metrics, and doesn't upsert again what it has
committed. Files that landed since then load as a run of their own. All work is
Spark stages; the driver only decides which version to write.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.operators.clean import CLEAN_COLUMNS
from salesflow.operators.ledger import load_markers, restart_pending_files
from salesflow.operators.merge import dedup_last_wins, upsert_audit_log
from salesflow.operators.profiles import METRIC_COLUMNS, file_metrics, line_outcomes
from salesflow.plans.joins import broadcast_if_small, stage
from salesflow.plans.store import VersionedTable
from salesflow.sources.dialects import file_dialects, match_headers
from salesflow.sources.landing import discover_landing_files
from salesflow.sources.lines import split_lines
from salesflow.sources.stored import ORDER_COLUMNS, ORDERS, typed_order_table


_VALUES = "customer_id string, product_id string, quantity decimal(18,4), price decimal(18,4), order_date timestamp_ntz"
# Applied rows of each run, and the orders they replaced as they were before the run.
RECORDED = {
    "audit": f"source_file string, line_no bigint, order_id string, op string, {_VALUES}, final boolean, run_id string",
    "replaced": f"order_id string, {_VALUES}, run_id string",
}


@dataclass
class Warehouse:
    """Folders of one deployment: order table, ledger, landings, rejects, audit, metrics."""

    spark: SparkSession
    root: str

    @property
    def orders(self) -> VersionedTable:
        return VersionedTable(self.spark, self.folder("orders"), "order_id")

    @property
    def ledger(self) -> VersionedTable:
        return VersionedTable(self.spark, self.folder("ledger"), "task_name")

    @property
    def runs(self) -> VersionedTable:
        """The files of the newest run; its id, run time and repair option are the commit's metadata."""
        return VersionedTable(self.spark, self.folder("runs"))

    @property
    def landings(self) -> VersionedTable:
        """Landed uploads, one folder for each receive date."""
        return VersionedTable(self.spark, self.folder("landings"), "source_file", partition="receive_date")

    def folder(self, name: str) -> str:
        return os.path.join(self.root, name)

    def record(self, rows: DataFrame, name: str, run_id: str) -> DataFrame:
        """Add a run's rows to the table ``name``, in place of any the run wrote before, and return them.

        Runs may have columns of their own; readers of the whole table merge the schemas.
        """
        (rows.withColumn("run_id", F.lit(run_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(self.folder(name)))
        schema = T.StructType([*rows.schema.fields, T.StructField("run_id", T.StringType())])
        return self.spark.read.schema(schema).parquet(self.folder(name)).filter(F.col("run_id") == run_id).drop("run_id")

    def recorded(self, name: str, run_id: str | None = None) -> DataFrame:
        """Rows of all runs, or of one, in the table ``audit`` or ``replaced``, with their ``run_id``."""
        rows = self.spark.read.schema(RECORDED[name]).parquet(self.folder(name))
        return rows if run_id is None else rows.filter(F.col("run_id") == run_id)

    def create_tables(self, stored: DataFrame | None = None, ledger: DataFrame | None = None) -> None:
        """Create the order table and ledger if absent; existing ones are untouched."""
        if self.orders.latest() is None:
            start = typed_order_table(stored) if stored is not None else \
                self.spark.createDataFrame([], ORDERS)
            self.orders.commit(start.select(*ORDER_COLUMNS), {"source": "initial"})
        if self.ledger.latest() is None:
            start = ledger if ledger is not None else \
                self.spark.createDataFrame([], "task_name string, completed_at string")
            self.ledger.commit(start.select("task_name", "completed_at"), {"source": "initial"})


@dataclass
class IngestResult:
    orders_version: int
    run_id: str
    files: int


def stage_outcomes(spark: SparkSession, lines: DataFrame, as_of, path: str,
                   repair: bool = False, match_names: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse and clean lines once, write them as Parquet and read them back.

    Returns (dialects, outcomes); both come from written tables.
    """
    found = file_dialects(lines, repair=repair)
    found = match_headers(found) if match_names else found
    found.write.mode("errorifexists").parquet(os.path.join(path, "dialects"))
    dialects = spark.read.parquet(os.path.join(path, "dialects"))
    outcomes = line_outcomes(split_lines(lines, dialects, repair=repair), as_of)
    outcomes.write.mode("errorifexists").parquet(os.path.join(path, "lines"))
    return dialects, spark.read.parquet(os.path.join(path, "lines"))


def rejects_of(outcomes: DataFrame) -> DataFrame:
    """Over-long lines and kept lines missing an id, with reason and text."""
    overlong = ~F.col("blank") & F.col("overlong")
    missing = F.col("kept") & ~F.col("has_keys")
    return outcomes.filter(overlong | missing).select(
        "source_file", "line_no",
        F.when(overlong, "too_many_fields").otherwise("missing_key").alias("reason"),
        "value",
    )


def load_lines(spark: SparkSession, wh: Warehouse, lines: DataFrame, files: DataFrame,
               as_of: dt.datetime | str, run_id: str, meta: dict | None = None, repair: bool = False) -> IngestResult:
    """Load the given files' lines into the order table and mark them done.

    ``files`` has a ``source_file`` column naming the files to load and mark. ``run_id`` must be the same when
    a stopped run is repeated, and so must the files. With ``repair``, separators that pad the end of a file's
    lines are removed first.
    """
    version = wh.orders.version_of(run_id)
    orders = wh.orders.read(version and version - 1)
    dialects, outcomes = stage_outcomes(spark, lines, as_of, os.path.join(wh.folder("staging"), uuid.uuid4().hex), repair)

    wh.record(rejects_of(outcomes), "rejects", run_id)
    clean = outcomes.filter(F.col("kept") & F.col("has_keys")).select(*CLEAN_COLUMNS)
    touched = broadcast_if_small(clean.select("order_id").distinct())
    replaced = wh.record(orders.join(touched, "order_id", "left_semi").select(*ORDER_COLUMNS), "replaced", run_id)
    wh.record(upsert_audit_log(replaced, clean), "audit", run_id)
    wh.record(file_metrics(dialects, outcomes).select(*METRIC_COLUMNS), "ingest_metrics", run_id)

    meta = {"run_id": run_id, **(meta or {})}
    if version is None:
        version = wh.orders.upsert(dedup_last_wins(clean).select(*ORDER_COLUMNS), meta)
    done = files.select("source_file").distinct()
    wh.ledger.upsert(load_markers(done, as_of), {**meta, "orders_version": version})
    return IngestResult(version, run_id, done.count())


def ingest(spark: SparkSession, wh: Warehouse, landing_files: DataFrame, lines: DataFrame,
           as_of: dt.datetime | str, repair: bool = False) -> IngestResult:
    """Load every pending delivery of the landing area; without any, nothing is written.

    A run that was stopped is finished first, with its own files, run time and ``repair``.
    """
    files = 0
    while True:
        run_id = f"ledger-{wh.ledger.latest()[0]:06d}"
        run = wh.runs.latest()
        stopped = run is not None and run[1]["run_id"] == run_id
        if not stopped:
            pending = stage(restart_pending_files(landing_files, wh.ledger.read()).select("source_file"), "pending")
            if pending.isEmpty():
                return IngestResult(wh.orders.latest()[0], run_id if files else "", files)
            wh.runs.commit(pending, {"run_id": run_id, "as_of": str(as_of), "repair": repair})
            run = wh.runs.latest()
        pending = wh.runs.read()
        own_lines = lines.join(broadcast_if_small(pending), "source_file", "left_semi")
        result = load_lines(spark, wh, own_lines, pending, run[1]["as_of"], run_id, repair=run[1]["repair"])
        files += result.files
        if not stopped:
            return IngestResult(result.orders_version, run_id, files)


def rebuild_orders(spark: SparkSession, wh: Warehouse, landing_files: DataFrame | None, lines: DataFrame,
                   as_of: dt.datetime | str, repair: bool = False, match_names: bool = False) -> DataFrame:
    """A fresh order table from every eligible landed file; ledger and stored rows ignored.

    Without a listing, every file that has lines counts. Each order names the line it comes from. With
    ``match_names``, misspelt header names supply their columns too.
    """
    if landing_files is not None:
        files = discover_landing_files(landing_files).select(F.col("path").alias("source_file"))
        lines = lines.join(broadcast_if_small(files), "source_file", "left_semi")
    run_id = uuid.uuid4().hex
    _, outcomes = stage_outcomes(spark, lines, as_of, os.path.join(wh.folder("staging"), run_id), repair, match_names)
    clean = outcomes.filter(F.col("kept") & F.col("has_keys")).select(*CLEAN_COLUMNS)
    table = VersionedTable(spark, wh.folder("rebuilt_orders"), "order_id")
    table.commit(dedup_last_wins(clean), {"run_id": run_id})
    return table.read()
