"""Intermediate tables in the shared work folder, and Arrow mapping over texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from salesflow.session import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, fn: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str,
             rows_out: int = 20_000) -> DataFrame:
    """Run a generator over the rows of each partition, moved as Arrow batches.

    ``fn`` gets the partition's rows as tuples in order and yields tuples of ``schema``. At most
    ``rows_out`` result rows are held at once.
    """
    types = df.sparkSession.createDataFrame([], schema).schema
    names = types.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(types)
        rows = (row for batch in batches for at in range(0, batch.num_rows, 1000)
                for row in zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns)))
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = zip(*held) if held else ([] for _ in names)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, arrow)], schema=arrow)

        for row in fn(rows):
            held.append(row)
            if len(held) >= rows_out:
                yield flush()
                held.clear()
        yield flush()

    return df.mapInArrow(run, types)
