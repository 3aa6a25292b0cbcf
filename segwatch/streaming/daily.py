"""Daily tables kept current over an order stream.

The order files are read as a file stream in arrival order.  Every micro-batch
is summed up by day, or by cell and day, and stored as a load of its own (see
:mod:`segwatch.sources.loads`); the table is the merge of all loads.  So nothing
has to be kept in memory between batches, a row counts on its day however late
it comes, and a batch that runs again after a failure replaces itself.  Progress
lives in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segwatch.operators import cells as C
from segwatch.operators import panel as PN
from segwatch.operators.dimensions import derive_dimensions
from segwatch.session import is_directory
from segwatch.settings import SERIES_KEYS
from segwatch.sources.loads import add_load, read_loads
from segwatch.sources.tables import ORDER_FEED_SCHEMA, SCORING_ORDERS_SCHEMA


def order_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: T.StructType = SCORING_ORDERS_SCHEMA
) -> DataFrame:
    """The order table at ``path`` (a folder of files, or one file) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def _run(query_builder, checkpoint: str, available_now: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 minutes")
    q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


def _store_sums(rows: DataFrame, sums: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str, available_now: bool):
    """Store the sums of every micro-batch as a load named after it."""

    def take(batch: DataFrame, batch_id: int) -> None:
        add_load(sums(batch), sink, str(batch_id))

    return _run(rows.writeStream.foreachBatch(take), checkpoint, available_now)


def stream_daily_totals(
    spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keep the day totals (count, price sum, mean, min, max) current; :func:`read_daily_totals` returns them."""
    orders = order_stream(spark, source, max_files_per_trigger)
    facts = orders.select("total_price_ttc", F.to_date("recorded_date").alias("day"))
    return _store_sums(facts, PN.daily_sums, sink, checkpoint, available_now)


def read_daily_totals(spark: SparkSession, sink: str) -> DataFrame:
    return PN.merge_daily_sums(read_loads(spark, sink, PN.DAILY_SUMS))


def stream_daily_pair_stats(
    spark: SparkSession, source: str, risk: DataFrame, kept: list[tuple[int, str, str]], sink: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
):
    """Keep the 13 daily measures of every kept pair cell current; :func:`read_daily_pair_stats` returns them.

    Each batch is joined to the static risk table; the kept pairs are fixed
    beforehand.
    """

    def sums(batch: DataFrame) -> DataFrame:
        return C.pair_day_partials(C.join_risk(derive_dimensions(batch), risk), kept)

    return _store_sums(order_stream(spark, source, max_files_per_trigger), sums, sink, checkpoint, available_now)


def read_daily_pair_stats(spark: SparkSession, sink: str) -> DataFrame:
    return C.pair_daily_stats(C.merge_partials(read_loads(spark, sink, C.DAY_PARTIALS), C.CELL_DAY_KEY))


def stream_changed_days(
    spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Record which recorded days each day of arrival changed, and by how much.

    A batch only stores the days of arrival that it brings, mostly one or two.
    A record that comes after its day of arrival was summed up adds to that
    day's row all the same.  :func:`read_changed_days` returns the table.
    """

    def sums(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.to_date("arrived_at").alias("arrival_day"), F.to_date("recorded_date").alias("day")).agg(
            F.count("*").alias("n_rows"), F.sum("total_price_ttc").cast("decimal(38,2)").alias("price_sum"),
            F.max("arrived_at").alias("last_arrival"),
        )

    feed = order_stream(spark, source, max_files_per_trigger, ORDER_FEED_SCHEMA)
    return _store_sums(feed, sums, sink, checkpoint, available_now)


def read_changed_days(spark: SparkSession, sink: str) -> DataFrame:
    columns = "arrival_day date, day date, n_rows long, price_sum decimal(38,2), last_arrival timestamp_ntz"
    return read_loads(spark, sink, columns).groupBy("arrival_day", "day").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("price_sum").cast("decimal(38,2)").alias("price_sum"),
        F.max("last_arrival").alias("last_arrival"),
    )


def stream_series_days(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    keys: tuple[str, ...] = SERIES_KEYS,
):
    """Keep the set of observed (day, series) combinations current in ``sink``.

    Streaming deduplication emits each combination once, when first seen;
    the file sink's commit log makes the append exactly-once across restarts.
    """
    orders = order_stream(spark, source, max_files_per_trigger)
    combos = derive_dimensions(orders).select("day", *keys).dropDuplicates(["day", *keys])
    writer = combos.writeStream.outputMode("append").format("parquet").option("path", sink)
    return _run(writer, checkpoint, available_now)
