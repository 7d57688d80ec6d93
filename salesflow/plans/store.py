"""Versioned Parquet tables with all-or-nothing commits.

Parquet has no in-place upsert, and overwriting a path while reading it
fails. Every write to a versioned table therefore goes to a folder of its own,
and only then is a commit entry recorded under ``_commits``. Readers take the
newest committed version, so they see either the previous table or the new one,
never a partial write; a failed write leaves an uncommitted folder that no
reader looks at. One writer per table is assumed.

A version is a base folder and the changes made to it since. An upsert writes
only its own rows, as one more change, so a load costs what its batch costs,
whatever the size of the table. Readers leave out the base rows whose key was
changed and add the last change of each key; Spark broadcasts the changed keys
as long as they are few. When changes pile up, the next upsert first folds them
into a new base.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folder name of a write, also readable as a column; the names sort by version.
_CHANGE = "_change"
# True on a change that only removes its key.
_GONE = "_gone"
_COMMITS = ("version int, meta string, columns string, key array<string>, "
            "base string, changes array<string>, base_rows bigint, changed_rows bigint")

# Changes are folded into the base when they hold this share of its rows, or are this many.
FOLD_SHARE = 0.25
FOLD_CHANGES = 24


class VersionedTable:
    """A table under ``root``.

    ``key`` names the columns by which an upsert replaces rows (never null); it is set by the first commit. Several rows may share a key;
    an upsert then replaces them all. ``partition`` names a column whose values get folders of their own.
    """

    def __init__(self, spark: SparkSession, root: str, key: str | list[str] | None = None,
                 partition: str | None = None):
        self.spark = spark
        self.root = root
        self.key = [key] if isinstance(key, str) else key
        self.partition = partition

    def commits(self) -> DataFrame:
        """All commit entries; ``meta`` is JSON text."""
        try:
            return self.spark.read.schema(_COMMITS).json(os.path.join(self.root, "_commits"))
        except AnalysisException:
            return self.spark.createDataFrame([], _COMMITS)

    def _entry(self, version: int | None = None):
        entries = self.commits()
        if version is not None:
            entries = entries.filter(F.col("version") == version)
        return entries.orderBy(F.desc("version")).first()

    def latest(self) -> tuple[int, dict] | None:
        """(version, metadata) of the newest commit, or None for a new table."""
        row = self._entry()
        return row and (row["version"], json.loads(row["meta"]))

    def version_of(self, run_id: str) -> int | None:
        """The version that the run with this id committed, or None."""
        mine = self.commits().filter(F.get_json_object("meta", "$.run_id") == run_id)
        return mine.agg(F.max("version")).first()[0]

    def _rows(self, schema: T.StructType, folders: list[str]) -> DataFrame:
        own = [T.StructField(_GONE, T.BooleanType()), T.StructField(_CHANGE, T.StringType())]
        reader = self.spark.read.schema(T.StructType([*schema.fields, *own])).option("basePath", self.root)
        return reader.parquet(*(os.path.join(self.root, folder) for folder in folders))

    def _current(self, entry) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(entry["columns"]))
        base = self._rows(schema, [entry["base"]]).select(*schema.names)
        if not entry["changes"]:
            return base
        changed = self._rows(schema, entry["changes"])
        if len(entry["changes"]) > 1:
            last = changed.groupBy(*entry["key"]).agg(F.max(_CHANGE).alias(_CHANGE))
            changed = changed.join(last, [*entry["key"], _CHANGE], "left_semi")
        added = changed.filter(~F.coalesce(_GONE, F.lit(False))).select(*schema.names)
        return base.join(changed.select(*entry["key"]), entry["key"], "left_anti").select(*schema.names).unionByName(added)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version (the newest by default)."""
        entry = self._entry(version)
        if entry is None:
            raise FileNotFoundError(f"no committed version {version or ''} under {self.root}")
        return self._current(entry)

    def _write(self, rows: DataFrame, version: int) -> tuple[str, int]:
        """Store rows in a folder of their own; returns its name and their number."""
        folder = f"{_CHANGE}={version:08d}-{uuid.uuid4().hex}"
        path = os.path.join(self.root, folder)
        if self.partition:
            # Gathered first, a large value in several parts, so that tasks don't each write a file for every value.
            rows.hint("rebalance", self.partition).write.mode("errorifexists").partitionBy(self.partition).parquet(path)
        else:
            rows.write.mode("errorifexists").parquet(path)
        return folder, self.spark.read.schema(rows.schema).parquet(path).count()

    def _record(self, entry: dict, meta: dict | None) -> int:
        row = {**entry, "meta": json.dumps(meta or {})}
        names = T._parse_datatype_string(_COMMITS).names
        one = self.spark.createDataFrame([tuple(row[name] for name in names)], _COMMITS)
        one.coalesce(1).write.mode("append").json(os.path.join(self.root, "_commits"))
        return entry["version"]

    def commit(self, df: DataFrame, meta: dict | None = None) -> int:
        """Make ``df`` the whole table, as the next version."""
        head = self._entry()
        version = 1 if head is None else head["version"] + 1
        base, n = self._write(df, version)
        return self._record({"version": version, "columns": df.schema.json(), "key": self.key, "base": base,
                             "changes": [], "base_rows": n, "changed_rows": 0}, meta)

    def upsert(self, rows: DataFrame, meta: dict | None = None, gone: DataFrame | None = None) -> int:
        """Replace or add the rows of every key in ``rows`` and remove the keys in ``gone``, as the next version."""
        head = self._entry()
        entry = {**head.asDict(), "version": head["version"] + 1}
        names = T.StructType.fromJson(json.loads(head["columns"])).names
        change = rows.select(*names).withColumn(_GONE, F.lit(False))
        if gone is not None:
            change = change.unionByName(gone.select(*head["key"]).withColumn(_GONE, F.lit(True)), allowMissingColumns=True)
        added, n = self._write(change, entry["version"])
        if n == 0:
            return self._record(entry, meta)
        if len(head["changes"]) >= FOLD_CHANGES or head["changed_rows"] > FOLD_SHARE * head["base_rows"]:
            entry["base"], entry["base_rows"] = self._write(self._current(head), head["version"])
            entry["changes"], entry["changed_rows"] = [], 0
        entry["changes"] = [*entry["changes"], added]
        entry["changed_rows"] += n
        return self._record(entry, meta)
