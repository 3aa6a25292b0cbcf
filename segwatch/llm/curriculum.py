"""Mixes sources to target weights that change in the course of training.

1. Every source gets a target of words by weight.  No source is repeated more
   than ``most`` times; what that leaves over goes to the others.
2. The documents of a source, in drawn order and repeated as needed, form one
   long stream.  Exact running totals of words, taken over all partitions,
   place each document in the stream of its source.
3. A source's weight in each phase of training, summed up over time, says how
   much of its stream is used by any moment.  Read backwards, that curve gives
   the moment at which a place in the stream is due.
4. One range sort by that moment puts the documents of all sources in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segwatch.llm.stage import store

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of runs without ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, schedules: Sequence[Sequence[float]], share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``(source, source_size, target, phases)`` of every source in ``sizes``, a table of ``source`` and ``size``.

    The sources, ordered by code point with null last, take the weight
    schedules in turn.  A schedule's mean is the source's weight.  Together
    they get ``share`` times all words, none more than ``most`` times its own.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    phases = F.array(*[F.array(*[F.lit(float(w)) for w in s]) for s in schedules])
    means = F.array(*[F.lit(sum(s) / len(s)) for s in schedules])
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("turn", place % len(schedules))
    sources = store(
        totals.select("source", "source_size", F.get(means, "turn").alias("weight"), F.get(phases, "turn").alias("phases")),
        "sources",
    )
    budget, rate = share * (sources.agg(F.sum("source_size")).first()[0] or 0), 0.0
    limit = most * F.col("source_size")
    while True:  # the words per unit of weight only rise, and at least one more source reaches its limit each time
        full = F.col("weight") * rate > limit
        held, free = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (budget - (held or 0)) / free if free else rate
        if higher <= rate * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, F.col("weight") * rate)).drop("weight")
        rate = higher


def _running(sizes: DataFrame, seed: int) -> DataFrame:
    """``sizes`` with ``begin``: the words before each document in the drawn order of its source."""
    tasks = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["source", "drawn", "id", "size"]
    drawn = sizes.withColumn("drawn", F.xxhash64(F.lit(seed), "id"))
    ordered = drawn.repartitionByRange(tasks, *order).sortWithinPartitions(*order).drop("drawn")
    schema = sizes.schema.simpleString()[len("struct<") : -1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            size = batch.column("size").to_numpy()
            ends = total + np.cumsum(size)
            total = int(ends[-1]) if len(ends) else total
            columns = dict(zip(batch.schema.names, batch.columns))
            yield pa.record_batch(columns | {"part": np.full(len(size), part, np.int32), "before": ends - size})

    placed = store(ordered.mapInArrow(run, f"{schema}, part:int, before:bigint"), "running_words")
    # at most one row per source and partition that holds it
    sums = placed.groupBy("source", "part").agg(F.min("before").alias("first"), F.sum("size").alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(
        F.col("source").alias("_source"), F.col("part").alias("_part"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
    )
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))
    return placed.join(bases, same).withColumn("begin", F.col("before") + F.col("shift")).select(*sizes.columns, "begin")


def _moment(used: Column, phases: Column) -> Column:
    """When, from 0 to 1, a schedule of equally long phases has used the share ``used`` of its words."""
    ends = F.transform(phases, lambda _, i: F.aggregate(F.slice(phases, F.lit(1), i + 1), F.lit(0.0), lambda a, w: a + w))
    due = used * F.element_at(ends, -1)
    done = F.size(F.filter(ends, lambda e: e <= due))
    before = F.coalesce(F.get(ends, done - 1), F.lit(0.0))
    return (done + F.coalesce((due - before) / F.get(phases, done), F.lit(0.0))) / F.size(phases)


def training_order(
    docs: DataFrame, schedules: Sequence[Sequence[float]], size: Column, key: str = "doc_id", source: str = "source",
    share: float = 1.5, most: float = 2.0, seed: int = 1,
) -> DataFrame:
    """The uses of all documents, sorted by the moment at which training reaches them.

    ``schedules`` are lists of weights, one for each of some equally long
    phases of training; see ``source_targets``.  Returns per use: ``key``,
    ``size``, ``source_size``, ``target`` (of the source), ``taken`` (words of
    the document over all its uses), ``use`` (from 0), ``words`` and
    ``position`` (0 to 1).  Every row of ``docs`` has a use 0, with no words and
    no position if the mix leaves it out; these come first.  The last document
    of a source is used up to the word that meets the target.

    Null sources are one source.  Documents without words take none.  Repeated
    rows are documents of their own.  The same input, however it is
    partitioned, gives the same result, and an empty table an empty one.
    """
    counted = F.coalesce(size.cast("long"), F.lit(0).cast("long"))
    sizes = store(docs.select(F.col(key).alias("id"), F.col(source).alias("source"), counted.alias("size")), "sizes")
    sources = source_targets(sizes, schedules, share, most).withColumnRenamed("source", "_source")
    placed = _running(sizes, seed).join(sources, F.col("source").eqNullSafe(F.col("_source")))
    placed = placed.withColumn("goal", F.round("target").cast("long"))
    uses = F.transform(
        F.sequence(F.lit(0), F.lit(math.ceil(most) - 1)),
        lambda i: F.struct(
            i.alias("use"), (i * F.col("source_size") + F.col("begin")).alias("begin"),
            F.greatest(F.lit(0), F.least("size", F.col("goal") - i * F.col("source_size") - F.col("begin"))).alias("words"),
        ),
    )
    whole = placed.withColumn("uses", uses).withColumn(
        "taken", F.aggregate("uses", F.lit(0).cast("long"), lambda total, u: total + u["words"])
    )
    each = whole.select("id", "size", "source_size", "target", "taken", "goal", "phases", F.inline("uses")).where("use = 0 OR words > 0")
    moment = F.when(F.col("words") > 0, _moment(F.try_divide("begin", "goal"), F.col("phases")))
    timed = each.select(
        F.col("id").alias(key), "size", "source_size", "target", "taken", "use", "words", moment.alias("position")
    )
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["position", key, "use"]
    return timed.repartitionByRange(tasks, *order).sortWithinPartitions(*order)

