"""Tokenised corpora in coded binary files, written in document order.

A row of the stored table is a segment: the keys and token counts of a run of
whole documents, and the coded ids of all of them (see ``range_coder``).
Files follow each other in key order, and so do the segments in a file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segwatch.llm.range_coder import decode, encode
from segwatch.llm.stage import slices
from segwatch.llm.tokens import ship_tokenizer, shipped_encoder

SEGMENT_BYTES = 12 << 20  # coding takes as many steps for a small segment as for a large one


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 2,
    files: int | None = None,
) -> None:
    """Write the token ids of every whole text, each followed by ``end_id``, in ascending key order.

    Null and empty texts are stored as the end id alone; null keys come first.
    ``files`` is the number of key ranges, by default the shuffle partitions.
    """
    name = ship_tokenizer(docs.sparkSession, tokenizer)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, encoder = TaskContext.get().partitionId(), 0, shipped_encoder(name)
        for batch in slices(batches, "body", SEGMENT_BYTES):
            ids, sizes = encoder.encode(batch.column("body"))
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            row = {"part": part, "first": first, "keys": batch.column("id").to_pylist(), "sizes": sizes + 1}
            first += len(ids)
            schema = pa.schema([("part", pa.int32()), ("first", pa.int64()),
                                ("keys", pa.list_(batch.schema.field("id").type)), ("sizes", pa.list_(pa.int64())),
                                ("body", pa.binary())])
            yield pa.RecordBatch.from_pylist([row | {"body": encode(ids)}], schema)

    slim = docs.select(F.col(key).alias("id"), F.col(text).alias("body"))
    count = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = slim.repartitionByRange(count, "id").sortWithinPartitions("id")
    ordered.mapInArrow(
        run, f"part int, first long, keys array<{kind}>, sizes array<long>, body binary"
    ).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Decode the files of ``write_tokens``: one row per document.

    Columns: ``key``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and,
    if asked for, ``ids``.  A damaged block fails the job.
    """
    stored = spark.read.parquet(path)
    kind = stored.schema["keys"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
            row, keys = batch.to_pylist()[0], batch.schema.field("keys").type.value_type
            ids, sizes = decode(row["body"]), np.array(row["sizes"], np.int64)
            ends = np.cumsum(sizes)
            begins = ends - sizes
            out = {
                "id": pa.array(row["keys"], keys), "part": np.full(len(sizes), row["part"], np.int32),
                "start": begins + row["first"], "n_tokens": sizes,
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)], pa.int64()),
            }
            if with_ids:
                out["ids"] = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids, pa.int64()))
            yield pa.record_batch(out)

    columns = f"id {kind}, part int, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    docs = stored.select("part", "first", "keys", "sizes", "body").mapInArrow(run, columns)
    totals = stored.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    bases = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    placed = docs.join(bases, "part").withColumn("start", F.col("start") + F.col("base"))
    return placed.drop("part", "base").withColumnRenamed("id", key)
