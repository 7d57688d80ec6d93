"""Join helpers that keep the large side from shuffling when the other is small.

``broadcast_if_small`` writes a side once to the shared work folder, measures
what was written (rows and serialised bytes), and hints a broadcast only when
that size is within ``spark.sql.autoBroadcastJoinThreshold``. Beyond it the
plain join stays, so Spark shuffles both sides and adaptive execution splits
skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.session import new_run_dir

_DEFAULT_LIMIT = 10 * 1024 * 1024
# Per-row overhead of the in-memory hash relation beyond the JSON text.
_ROW_OVERHEAD = 32


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes (-1 turns broadcasting off)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", str(_DEFAULT_LIMIT))
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024 ** 2, "mb": 1024 ** 2, "g": 1024 ** 3, "gb": 1024 ** 3}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix) and raw[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(raw[: -len(suffix)]) * units[suffix]
    return int(raw)


def measured_size(df: DataFrame) -> tuple[int, int]:
    """(rows, approximate bytes) of a DataFrame, computed on the executors."""
    row = df.select(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))).alias("b"),
    ).first()
    n = int(row["n"] or 0)
    return n, int(row["b"] or 0) + _ROW_OVERHEAD * n


def stage(df: DataFrame, name: str = "staged") -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back.

    Use it for rows that several later steps read: they are computed once, and a
    lost executor costs a re-read instead of a recomputation.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """``df``, staged, with a broadcast hint when its measured size fits the limit."""
    limit = broadcast_limit(df.sparkSession) if limit is None else limit
    if limit < 0:
        return df
    df = stage(df, "join-side")
    return F.broadcast(df) if measured_size(df)[1] <= limit else df
