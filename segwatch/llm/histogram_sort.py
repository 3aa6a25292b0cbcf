"""Shards of near-equal size by histogram sort.

The boundaries between shards are found before any row moves.  Each round
counts, over all partitions, the exact bytes below candidate boundaries and
narrows every open boundary to the interval that holds its target.  When all
are within the tolerance, the rows are exchanged once, in key order.

Only DataFrame functions are used; a round brings at most ``probes`` sums for
each boundary to the driver, whatever the size of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segwatch.llm.stage import store


def _interval(key: Column, intervals: list[tuple[int, int]]) -> Column:
    """Number of the disjoint interval that holds the key, else null."""
    tests = [(n, (key >= low) & (key < high)) for n, (low, high) in enumerate(intervals)]
    return reduce(lambda c, t: c.when(t[1], t[0]), tests[1:], F.when(tests[0][1], tests[0][0]))


def splitters(sizes: DataFrame, shards: int, tolerance: float = 0.001, probes: int = 256) -> list[int]:
    """Keys at which the next shard begins, so that shards hold near-equal sums of ``size``.

    ``sizes`` has long columns ``key`` and ``size``.  A boundary may miss its
    target by ``tolerance`` of a shard, or by half of the largest row if no key
    lies closer.  Rows with equal keys stay together.
    """
    whole = sizes.agg(F.min("key"), F.max("key"), F.sum("size")).first()
    if whole[0] is None or shards < 2:
        return []
    aims = {n: whole[2] * n / shards for n in range(1, shards)}
    slack, found = tolerance * whole[2] / shards, {}
    open_at = dict.fromkeys(aims, (int(whole[0]), int(whole[1]) + 1, 0))
    while open_at:
        spans = sorted({(low, high) for low, high, _ in open_at.values()})
        steps = [-(-(high - low) // probes) for low, high in spans]
        within = sizes.withColumn("span", _interval(F.col("key"), spans)).where("span IS NOT NULL")
        low = F.get(F.array(*[F.lit(x[0]).cast("long") for x in spans]), "span")
        step = F.get(F.array(*[F.lit(x).cast("long") for x in steps]), "span")
        cells = within.select("span", F.floor((F.col("key") - low) / step).alias("cell"), "size")
        sums = {(r["span"], r["cell"]): r["n"] for r in cells.groupBy("span", "cell").agg(F.sum("size").alias("n")).collect()}
        for n, (low_key, high_key, below) in list(open_at.items()):
            span = spans.index((low_key, high_key))
            edge, cell = low_key, 0
            while below + sums.get((span, cell), 0) < aims[n]:
                below += sums.get((span, cell), 0)
                cell += 1
                edge += steps[span]
            after, following = below + sums.get((span, cell), 0), edge + steps[span]
            nearest = min((aims[n] - below, edge), (after - aims[n], following))
            if nearest[0] <= slack or steps[span] == 1:
                found[n] = nearest[1]
                del open_at[n]
            else:
                open_at[n] = (edge, min(following, high_key), below)
    return [found[n] for n in sorted(found)]


def shard(docs: DataFrame, size: Column, shards: int, key: str = "doc_id", tasks: int | None = None) -> DataFrame:
    """``docs`` in ``shards`` key ranges with near-equal sums of ``size``.

    Adds ``shard`` (from 0) and ``slot``, the row's place in its shard in key
    order, without gaps; columns of these names are replaced.  The key is a
    whole number; null keys sort first and rows with equal keys share a shard.
    Texts may be null or empty.  An empty table gives an empty result.
    ``tasks`` is the number of partitions of the exchange; a shard may span
    many of them.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 62)))
    bounds = splitters(store(docs.select(place.alias("key"), size.cast("long").alias("size")), "sizes"), shards)
    number = reduce(lambda total, b: total + (place >= b).cast("int"), bounds, F.lit(0))
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    tasks = tasks or max(shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    moved = docs.select(F.struct(*kept).alias("row"), number.alias("shard"), place.alias("place"))
    ordered = moved.repartitionByRange(tasks, "shard", "place").sortWithinPartitions("shard", "place")
    stored = store(ordered.select("row", "shard", F.monotonically_increasing_id().alias("at")), "sharded")
    # the upper bits of ``at`` are the partition, so there are at most tasks + shards rows of counts
    part = F.shiftright("at", 33)
    counts = stored.groupBy("shard", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    numbered = stored.withColumn("part", part).join(F.broadcast(firsts), ["shard", "part"])
    return numbered.select("row.*", "shard", (F.col("at") + F.col("shift")).alias("slot"))
