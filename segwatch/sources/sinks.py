"""Writers: stage tables, the results table, CSV export, keyed merges, the model store.

Every writer goes through Spark's parallel writers; nothing is collected.
Checks that need an answer on the driver (a repeated key) bring back at
most one row.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segwatch.operators.model import params_from_rows, weights_frame
from segwatch.session import path_exists, work_dir
from segwatch.settings import SERIES_KEYS


class DuplicateKey(ValueError):
    """A table that must hold one row per key would hold two."""


def duplicate_keys(frame: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Keys that occur on more than one row, with their row count (NULL equals NULL)."""
    return frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")


def assert_unique(frame: DataFrame, keys: list[str] | tuple[str, ...], what: str = "table") -> None:
    """Raise :class:`DuplicateKey` when a key occurs twice."""
    hit = duplicate_keys(frame, keys).limit(1).collect()
    if hit:
        raise DuplicateKey(f"{what}: key {hit[0].asDict()} occurs on {hit[0]['n_rows']} rows")


def write_stage(
    frame: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
    unique: list[str] | tuple[str, ...] | None = None,
) -> DataFrame:
    """Write a stage as Parquet and return it read back (this also cuts the lineage).

    With ``unique`` the rows are first checkpointed to the shared checkpoint
    folder, so the key check and the write read one computed copy instead of
    running the upstream plan twice; a repeated key fails before anything is
    written to ``path``.
    """
    if unique:
        work_dir(frame.sparkSession)
        frame = frame.checkpoint(eager=True)
        assert_unique(frame, unique, path)
    writer = frame.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = frame.sparkSession.read.parquet(path)
    return back.select(*frame.columns)


def materialize_table(
    frame: DataFrame, name: str, location: str, mode: str, comment: str | None = None
) -> DataFrame:
    """Create, append to or replace a named catalog table stored at ``location``.

    ``mode`` is ``overwrite`` (create or replace) or ``append``.  A non-empty
    ``comment`` is stored on the table.
    """
    spark = frame.sparkSession
    frame.write.mode(mode).format("parquet").option("path", location).saveAsTable(name)
    if comment:
        spark.sql(f"COMMENT ON TABLE {name} IS '{comment.replace(chr(39), chr(39) * 2)}'")
    return spark.table(name)


def table_comment(spark: SparkSession, name: str) -> str | None:
    """The comment stored on a catalog table, if any."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Comment'").collect()
    return rows[0]["data_type"] if rows else None


def append_new_pairs(spark: SparkSession, location: str, new_rows: DataFrame) -> DataFrame:
    """Append the statistics of further pairs to a stored pair-statistics table.

    Refuses (raises :class:`DuplicateKey`) when a pair of ``new_rows`` is
    already stored, so a second append cannot double its rows.  The stored
    rows are not rewritten.
    """
    stored = spark.read.parquet(location)
    incoming = new_rows.select("pair_id").distinct()
    clash = stored.select("pair_id").distinct().join(incoming, "pair_id", "inner").limit(1).collect()
    if clash:
        raise DuplicateKey(f"pair {clash[0]['pair_id']} is already stored in {location}")
    new_rows.select(*stored.columns).write.mode("append").parquet(location)
    return spark.read.parquet(location)


RESULT_METRICS = ("mse_auto", "mde_auto", "mae_auto", "r2s_auto", "map_auto")


def results_frame(scored: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Scored series-days in the results-table layout.

    The day becomes a midnight timestamp, NULL keys become '' (the stored
    keys are text), and the channels and reconstructions take their stored
    names.  Columns are selected by name, never by position.
    """
    return scored.select(
        F.col("day").cast("timestamp_ntz").alias("recorded_date"),
        *[F.coalesce(F.col(k), F.lit("")).alias(k) for k in keys],
        F.col("y_count").alias("mean_count_r"),
        F.col("y_price").alias("mean_price_r"),
        F.col("f_count").alias("mean_count_r_f_ae"),
        F.col("f_price").alias("mean_price_r_f_ae"),
        *RESULT_METRICS,
    )


def write_results_table(scored: DataFrame, path: str, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Write scored series-days to the results table and read it back.

    Fails with :class:`DuplicateKey` before writing if two rows share the
    stored key (day and the six keys after NULL became '').
    """
    out = results_frame(scored, keys)
    return write_stage(out, path, unique=["recorded_date", *keys])


def write_csv(frame: DataFrame, path: str) -> None:
    """';'-separated text with one header line, days as yyyy-MM-dd and NULL as an empty field.

    An existing ``path`` is an error, never replaced.
    """
    (
        frame.write.mode("errorifexists")
        .option("sep", ";")
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`write_csv` back with a declared schema.

    A quoted empty field is empty text, a bare one is NULL.
    """
    quoted_empty = "\u0001"
    rows = (
        spark.read.schema(schema)
        .option("sep", ";")
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("emptyValue", quoted_empty)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == quoted_empty, "").otherwise(F.col(c)) for c in texts})


# -- keyed merge ------------------------------------------------------------


def merge_by_key(
    spark: SparkSession, path: str, rows: DataFrame, keys: list[str] | tuple[str, ...], partition: str = "day"
) -> DataFrame:
    """Upsert ``rows`` into the table at ``path``: same key replaces, new keys are added.

    The table is partitioned by ``partition``, one of the keys, and only the
    partitions that ``rows`` touch are read and rewritten.  Keys compare with
    NULL equal to NULL.  The same merge can be run again without effect.
    """
    work_dir(spark)
    rows = rows.checkpoint()  # the rows are read several times below
    repeated = rows.groupBy(*keys).count().where("count > 1").first()
    if repeated:
        raise DuplicateKey(f"rows to merge repeat a key: {repeated}")
    merged = rows
    if path_exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path)
        touched = rows.select(F.col(partition).alias("_touched")).distinct()
        near = stored.join(touched, F.col(partition).eqNullSafe(F.col("_touched")), "left_semi")
        same = reduce(lambda a, b: a & b, [near[k].eqNullSafe(rows[k]) for k in keys])
        kept = near.join(rows, same, "left_anti").select(*rows.columns)
        merged = kept.unionByName(rows).checkpoint()  # read in full before its files are replaced
    writer = merged.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


# -- model store ------------------------------------------------------------

MODEL_SETTINGS_SCHEMA = "units int, channels int, window_days int, gate_order string, loss string"


def save_model(
    spark: SparkSession, params: dict[str, np.ndarray], path: str, window_days: int, loss: str = "mae"
) -> None:
    """Store the weights table and the architecture settings under ``path`` (which must be new)."""
    weights_frame(spark, params).coalesce(1).write.mode("errorifexists").parquet(f"{path}/weights")
    units = int(params["encoder/recurrent_kernel"].shape[0])
    channels = int(params["decoder/recurrent_kernel"].shape[0])
    spark.createDataFrame(
        [(units, channels, int(window_days), "i,f,g,o", loss)], MODEL_SETTINGS_SCHEMA
    ).coalesce(1).write.mode("errorifexists").parquet(f"{path}/settings")


def stored_weights(spark: SparkSession, path: str) -> DataFrame:
    """The weights table of a model saved by :func:`save_model`."""
    return spark.read.parquet(f"{path}/weights")


def load_model(spark: SparkSession, path: str) -> tuple[dict[str, np.ndarray], dict]:
    """Reload a model saved by :func:`save_model`: tensors and settings."""
    settings = spark.read.parquet(f"{path}/settings").first().asDict()
    params = params_from_rows(stored_weights(spark, path).collect())
    if params["encoder/recurrent_kernel"].shape[0] != settings["units"]:
        raise ValueError("stored settings do not match the stored tensors")
    return params, settings
