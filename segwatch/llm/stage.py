"""Stored intermediate results and small column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from segwatch.session import run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The corpus table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def store(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` below the shared work folder and read it back.

    Cuts the lineage, so that a lost executor costs only its own tasks and
    nothing before this point runs twice.
    """
    path = run_dir(frame.sparkSession, f"llm/{name}")
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Batches cut so that ``column`` holds about ``most`` bytes in each (one row at least)."""
    for batch in batches:
        sizes = [0 if x is None else x for x in pc.binary_length(batch.column(column)).to_pylist()]
        first = total = 0
        for row, size in enumerate(sizes):
            if total and total + size > most:
                yield batch.slice(first, row - first)
                first, total = row, 0
            total += size
        if first < len(sizes):
            yield batch.slice(first)
