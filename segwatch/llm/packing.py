"""Packing of documents into training sequences by length patterns.

Only the histogram of piece lengths reaches the driver, which has one count
per possible length however many documents there are.  The plan made from it
says how often each length pattern is repeated:

1. enumerate the patterns of two or three lengths that fill a sequence exactly;
2. fit their repeat counts to the histogram by non-negative least squares;
3. round the counts, never using more pieces than there are;
4. pack the pieces left over by best fit.

Every piece then finds its place from its length and its rank among the
pieces of that length, so no group of pieces ever meets in one task.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segwatch.llm.stage import slices, store
from segwatch.llm.tokens import ship_tokenizer, shipped_encoder

Run = tuple[tuple[int, ...], int]


def patterns(counts: np.ndarray) -> np.ndarray:
    """All patterns of two or three lengths with pieces that sum to the full length.

    ``counts[n]`` is the number of pieces of length n.  Rows are descending;
    pairs end in 0.
    """
    full, found = len(counts) - 1, []
    for a in np.flatnonzero(counts[:full])[::-1]:
        b = np.arange(min(a, full - a), (full - a - 1) // 2, -1)
        c = full - a - b
        fits = (counts[b] > 0) & ((c == 0) | (counts[c] > 0)) & (b > 0)
        found.append(np.column_stack([np.full(fits.sum(), a), b[fits], c[fits]]))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def fit_repeats(rows: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Non-negative repeat counts x that minimise the squared error of the histogram.

    Multiplicative steps keep x non-negative.  Length 0 stands for "no third piece".
    """
    wanted = counts.astype(float)
    wanted[0] = 0
    goal = wanted[rows].sum(1)
    x = np.full(len(rows), wanted.sum() / max(1, rows.astype(bool).sum()))
    for _ in range(steps):
        made = np.bincount(rows.ravel(), np.repeat(x, 3), len(counts))
        made[0] = 0
        x *= goal / np.maximum(made[rows].sum(1), 1e-9)
    return x


def best_fit(left: np.ndarray) -> list[Run]:
    """Runs that use up ``left``: each sequence is filled with the longest pieces that still fit.

    Equal sequences are made together, so the number of runs depends on the
    number of lengths and not on the number of pieces.
    """
    full, left, runs = len(left) - 1, left.copy(), []
    lengths = np.flatnonzero(left).tolist()
    while lengths:
        used: dict[int, int] = {}
        room, upto = full, len(lengths)
        while room and (upto := bisect_right(lengths, room, 0, upto)):
            length = lengths[upto - 1]
            used[length] = min(room // length, int(left[length]))
            room -= used[length] * length
            upto -= 1
        repeat = min(int(left[n]) // k for n, k in used.items())
        for n, k in used.items():
            left[n] -= k * repeat
            if not left[n]:
                lengths.remove(n)
        runs.append((tuple(n for n, k in used.items() for _ in range(k)), repeat))
    return runs


def plan(counts: np.ndarray) -> list[Run]:
    """Patterns with their repeat counts that together use every piece of the histogram once."""
    full, left = len(counts) - 1, counts.copy()
    runs: list[Run] = [((full,), int(left[full]))] if left[full] else []
    left[full] = 0
    rows = patterns(left)
    if len(rows):
        x = fit_repeats(rows, left)
        order = np.argsort(-x, kind="stable")
        whole = np.diff(np.floor(np.cumsum(x[order]) + 0.5), prepend=0).astype(np.int64)
        for row, repeat in zip(rows[order[whole > 0]].tolist(), whole[whole > 0].tolist()):
            row = tuple(n for n in row if n)
            repeat = min(repeat, *(int(left[n]) // row.count(n) for n in row))
            if repeat:
                runs.append((row, repeat))
                for n in row:
                    left[n] -= repeat
    return runs + best_fit(left)


def slots(runs: list[Run]) -> dict[str, np.ndarray]:
    """Per place of a run, in order of length and rank: first rank, first sequence and offset."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for row, repeat in runs:
        offset = 0
        for n in row:
            rows.append((n, taken.get(n, 0), sequence, offset))
            taken[n] = taken.get(n, 0) + repeat
            offset += n
        sequence += repeat
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return {"key": (table[:, 0] << 44) + table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


def pieces(docs: DataFrame, key: str, text: str, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Token pieces of at most ``length`` ids, numbered within their task and length."""
    kind = docs.schema[key].dataType.simpleString()
    name = ship_tokenizer(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder, seen = shipped_encoder(name), np.zeros(length + 1, np.int64)
        for batch in slices(batches, "body"):
            ids, sizes = encoder.encode(batch.column("body"))
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
            sizes = sizes + 1
            number = -(-sizes // length)
            doc = np.repeat(np.arange(len(sizes)), number)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
            head = (sizes - (number - 1) * length)[doc]
            start = np.where(piece == 0, 0, head + (piece - 1) * length)
            size = np.where(piece == 0, head, length)
            begin = (np.cumsum(sizes) - sizes)[doc] + start
            order = np.argsort(size, kind="stable")
            ordered = size[order]
            first = np.searchsorted(ordered, ordered)
            rank = np.empty(len(size), np.int64)
            rank[order] = seen[ordered] + np.arange(len(size)) - first
            seen += np.bincount(size, minlength=length + 1)
            marks = [zlib.crc32(ids[a : a + n]) for a, n in zip(begin.tolist(), size.tolist())]
            yield pa.record_batch(
                {
                    "id": batch.column("id").take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                    "start": start, "length": size, "ids_crc32": pa.array(marks, pa.int64()),
                    "part": np.full(len(size), part, np.int32), "rank": rank,
                }
            )

    slim = docs.select(F.col(key).alias("id"), F.col(text).alias("body"))
    return slim.mapInArrow(
        run, f"id {kind}, piece int, start long, length long, ids_crc32 long, part int, rank long"
    )


def pack(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Places of all documents in sequences of at most ``length`` tokens.

    A document is its token ids and ``end_id``; only a longer one is cut, with
    the short piece first.  Returns per piece: ``key``, ``piece``, ``start``
    (its first id in the document), ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset`` (its first id in the sequence).  Null and empty texts are
    packed as the end id alone, repeated rows each get a place of their own,
    and an empty table gives an empty result.
    """
    stored = store(pieces(docs, key, text, tokenizer, length, end_id), "pieces")
    sizes = store(stored.groupBy("length", "part").count(), "piece_counts")
    counts = np.zeros(length + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most one row per length
        counts[row["length"]] = row["n"]
    places = docs.sparkSession.sparkContext.broadcast(slots(plan(counts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = places.value
        for batch in batches:
            wanted = (batch.column("length").to_numpy() << 44) + batch.column("rank").to_numpy()
            slot = np.searchsorted(at["key"], wanted, side="right") - 1
            own = [batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")]
            sequence = at["sequence"][slot] + wanted - at["key"][slot]
            yield pa.record_batch(
                [*own, pa.array(sequence), pa.array(at["offset"][slot])], [*out.fieldNames()]
            )

    ranked = stored.join(firsts, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("first"))
    out = stored.select("id", "piece", "start", "length", "ids_crc32", F.lit(0).cast("long").alias("sequence_id"),
                        F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(locate, out).withColumnRenamed("id", key)
