"""Finds benchmark passages in documents with Wu-Manber multi-pattern search.

Every run of ten consecutive words of a benchmark item is a pattern.  The
search looks at a block of bytes, and a shift table says how far it can move
on without missing a pattern; where the table says 0, the block selects a
bucket of patterns, and direct comparison confirms an occurrence.

Patterns are searched in lots of bounded size, one pass over the documents for
each, so a large benchmark costs passes and not memory.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwatch.llm.stage import slices, store

WINDOW_WORDS = 10
LOT = 50_000
#: Lower-cases A-Z and turns every byte outside words (digits, letters, non-ASCII) into a blank.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


class PatternSearch:
    """Wu-Manber search for patterns of similar length."""

    def __init__(self, patterns: list[bytes]) -> None:
        self.least = min(map(len, patterns))
        # blocks long enough that a chance block of text is rarely part of a pattern
        self.block = min(self.least, max(2, math.ceil(math.log(2 * self.least * len(patterns), 4))))
        self.furthest = self.least - self.block + 1
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[bytes, dict[bytes, list[bytes]]] = defaultdict(lambda: defaultdict(list))
        for p in patterns:
            for end in range(self.block, self.least + 1):
                piece = p[end - self.block : end]
                self.shift[piece] = min(self.shift.get(piece, self.furthest), self.least - end)
            self.buckets[p[self.least - self.block : self.least]][p[: self.block]].append(p)
        self.buckets = {k: dict(v) for k, v in self.buckets.items()}

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Every occurrence, as its place and the pattern."""
        shift, block, furthest, at, end = self.shift.get, self.block, self.furthest, self.least, len(text)
        while at <= end:
            step = shift(text[at - block : at], furthest)
            if step:
                at += step
                continue
            first = at - self.least
            bucket = self.buckets[text[at - block : at]]
            for p in bucket.get(text[first : first + block], ()):
                if text.startswith(p, first):
                    yield first, p
            at += 1


def searches(patterns: list[bytes]) -> list[PatternSearch]:
    """One search for each class of lengths, so that a short pattern does not slow the long ones."""
    classes = defaultdict(list)
    for p in patterns:
        classes[len(p).bit_length()].append(p)
    return [PatternSearch(own) for own in classes.values()]


def windows(items: DataFrame, key: str, text: str, words: int = WINDOW_WORDS) -> DataFrame:
    """``(pattern, items)``: every distinct run of ``words`` words and the keys it comes from, as text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body", 1 << 18):
            rows = []
            for item, body in zip(batch.column("item").to_pylist(), batch.column("body").to_pylist()):
                own = (body or b"").translate(FOLD).split()
                runs = {b" ".join(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else ()
                rows += [(b" " + r + b" ", item) for r in runs]
            yield pa.record_batch(
                [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                ["pattern", "item"],
            )

    slim = items.select(F.col(key).cast("string").alias("item"), F.col(text).cast("binary").alias("body"))
    found = slim.mapInArrow(run, "pattern binary, item string")
    return found.groupBy("pattern").agg(F.collect_set("item").alias("items"))


def scan(docs: DataFrame, carry: Column, text: str, patterns: DataFrame) -> DataFrame:
    """``row`` (the carried value), ``n_words``, ``spans`` and ``items`` of every document.

    ``spans`` holds first and last-plus-one word numbers of the hit passages in
    turn, and ``items`` the benchmark keys (as text, sorted) with a passage there.
    """
    stored = store(patterns, "patterns")
    lots = max(1, math.ceil(stored.count() / LOT))
    now = docs.select(
        carry.alias("row"), F.col(text).cast("binary").alias("body"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    schema = now.schema
    for lot in range(lots):
        rows = stored.where(F.pmod(F.xxhash64("pattern"), F.lit(lots)) == lot).collect()  # about LOT patterns
        owners = docs.sparkSession.sparkContext.broadcast({bytes(r["pattern"]): r["items"] for r in rows})
        now = now.mapInArrow(_searcher(owners), schema)
        if lot + 1 < lots:
            now = store(now, "scanned")
    return now.drop("body")


def _searcher(owners: Broadcast) -> Callable:
    """Adds the occurrences of the broadcast patterns to the rows of each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = owners.value
        tables = searches(list(table))
        for batch in slices(batches, "body"):
            counts, spans, items = [], [], []
            olds = zip(*(batch.column(c).to_pylist() for c in ("body", "spans", "items")))
            for body, old_spans, old_items in olds:
                own = (body or b"").translate(FOLD).split()
                counts.append(len(own))
                text = b" " + b" ".join(own) + b" "
                found = [x for search in tables for x in search.find(text)] if own else []
                if found:
                    blanks = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
                    hit = np.zeros(len(own) + 2, np.int8)
                    for a, b in zip(old_spans[::2], old_spans[1::2]):
                        hit[a + 1 : b + 1] = 1
                    for first, p in found:
                        at = int(np.searchsorted(blanks, first))
                        hit[at + 1 : at + p.count(b" ")] = 1
                    old_spans = np.flatnonzero(np.diff(hit)).tolist()
                    old_items = sorted({*old_items, *(i for _, p in found for i in table[p])})
                spans.append(old_spans)
                items.append(old_items)
            yield pa.record_batch(
                {
                    "row": batch.column("row"), "body": batch.column("body"), "n_words": pa.array(counts, pa.int64()),
                    "spans": pa.array(spans, pa.list_(pa.int32())), "items": pa.array(items, pa.list_(pa.string())),
                }
            )

    return run


def contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text", words: int = WINDOW_WORDS,
) -> DataFrame:
    """Per document: ``key``, ``n_words``, ``n_hit`` (words inside benchmark passages), ``spans`` and ``items``.

    Words are runs of digits, letters and non-ASCII characters, lower-cased in
    A-Z.  An item with fewer than ``words`` words is one passage; an item or a
    document without words (null, empty) matches nothing.  A passage of an item
    without a key counts as hit but names no item.  Repeated rows are all returned.
    """
    found = scan(docs, F.col(key), text, windows(benchmark, item_key, item_text, words))
    return found.select(F.col("row").alias(key), "n_words", _hits().alias("n_hit"), "spans", "items")


def _hits() -> Column:
    signed = F.transform("spans", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, x: total + x)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **settings: str | int) -> DataFrame:
    """The documents without any benchmark passage, columns unchanged."""
    patterns = windows(benchmark, settings.pop("item_key", "item_id"), settings.pop("item_text", "text"), **settings)
    return scan(docs, F.struct(*docs.columns), text, patterns).where(F.size("spans") == 0).select("row.*")
