"""Session helpers: the shared work folder and Spark settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stored stages, checkpoints and streaming state.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a private folder of its own; on a cluster an
    unset value is an error, because executors cannot reach a local folder.
    """
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not named and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="segwatch-"))
    return (named or context.getCheckpointDir()).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """The path of a fresh folder for one run of one job, below the shared work folder."""
    return f"{work_dir(spark)}/segwatch/{job}/{uuid.uuid4().hex}"


def tune_for_jobs(spark: SparkSession) -> None:
    """Turn on the runtime re-planning the jobs count on.

    Adaptive execution coalesces small shuffle partitions, splits the
    partitions of hot join keys (one billing account may hold a large share
    of all orders) and switches a join to broadcast only when the measured
    size of one side is below the broadcast threshold.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def literal_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small table of literal rows, built on the JVM (no Python worker is involved)."""
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())
