"""Spreading the rows of a narrow scan over all cores.

Parsing CSV lines costs far more CPU per byte than scanning them. A table
kept in a few large Parquet row groups would be parsed on a handful of cores,
however small ``spark.sql.files.maxPartitionBytes`` is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_scan(scan: DataFrame) -> DataFrame:
    """A table as read, dealt over all cores if its scan has fewer splits.

    Give it the plain read only: counting the splits of a scan runs no job.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < cores else scan
