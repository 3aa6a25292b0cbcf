"""Near-duplicate documents by SimHash fingerprints, compared on bit planes.

1. Every whole text gets a 64-bit fingerprint of its word shingles.
2. Equal fingerprints are joined into one row, so copies cost nothing later.
3. The 64 bits are cut into bands.  Two fingerprints within the radius agree
   on at least ``bands - radius`` whole bands, so every link meets in a bucket
   of fingerprints that are equal there.  Buckets above ``block`` rows are cut
   into blocks, and each pair of blocks is a task of its own.
4. Inside a bucket, bit planes hold one bit of 64 fingerprints per machine
   word.  Carry-save counters add up the differing planes for all of them at
   once, and a comparison stops as soon as every distance exceeds the radius.
5. Each task returns a spanning forest of its links, never all pairs; the
   forests are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwatch.llm.components import components
from segwatch.llm.stage import slices, store

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 text: a bit is 1 if it is set in over half the shingle hashes.

    Words are separated by ASCII white space and lower-cased in A-Z.  A text
    with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = list(accumulate((len(w) + 1 for w in words), initial=-1))
    span = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a + 1 : b], HASH_SEED) for a, b in zip(ends, ends[span:])), ">u8", len(words) - span + 1
    )
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first : first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(key, fingerprint)`` of every row, the fingerprint as a signed long; null text counts as empty."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "body"):
            marks = [fingerprint(t or b"", shingle_words) for t in part.column("body").to_pylist()]
            yield pa.record_batch(
                [part.column("id"), pa.array(np.array(marks, np.uint64).view(np.int64))], ["id", "fingerprint"]
            )

    slim = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("body"))
    return slim.mapInArrow(run, f"id {kind}, fingerprint long")


def _planes(marks: np.ndarray) -> np.ndarray:
    """Bit planes of the fingerprints: row b holds bit b of all of them, 64 to a word."""
    bits = np.unpackbits(marks.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).T
    padded = np.zeros((64, -(-len(marks) // 64) * 64), np.uint8)
    padded[:, : len(marks)] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


def near(marks: np.ndarray, planes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (position in ``marks``, position in ``planes``) at most ``radius`` bits apart.

    The counters are bit-sliced too: counter word k holds bit k of 64 running
    distances.  Adding a plane ripples a carry through them, and ``over``
    marks the distances that have passed the radius.  Words in which all 64
    have passed it are abandoned.  Padding at the end of ``planes`` may match.
    """
    flips = np.where(marks[:, None] >> np.arange(63, -1, -1, dtype=np.uint64) & np.uint64(1), ~np.uint64(0), np.uint64(0))
    row, word = (x.ravel() for x in np.indices((len(marks), planes.shape[1])))
    counters = [np.zeros(len(row), np.uint64) for _ in range(radius.bit_length())]
    over = np.zeros(len(row), np.uint64)
    for bit in range(64):
        carry = planes[bit, word] ^ flips[row, bit]
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        over |= carry | _above(counters, radius)
        if bit % 8 == 7:
            live = over != ~np.uint64(0)
            if not live.all():
                row, word, over, counters = row[live], word[live], over[live], [c[live] for c in counters]
    pair, place = np.nonzero(np.unpackbits((~over).view(np.uint8)).reshape(-1, 64))
    return row[pair], word[pair] * 64 + place


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Where the bit-sliced counts are greater than ``radius``."""
    above, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal &= counters[k]
        else:
            above |= equal & counters[k]
            equal &= ~counters[k]
    return above


def forest(left: np.ndarray, right: np.ndarray, radius: int, rows: int = 64) -> np.ndarray:
    """Links between two blocks of fingerprints that join all that are linked, one per join."""
    planes, links = _planes(right), []
    tree = np.arange(len(left) + len(right))
    for first in range(0, len(left), rows):
        mark, other = near(left[first : first + rows], planes, radius)
        mark, other = mark[other < len(right)] + first, other[other < len(right)]
        starts = np.flatnonzero(np.r_[True, mark[1:] != mark[:-1]]) if len(mark) else []
        for own, found in zip(mark[starts], np.split(other, starts[1:])) if len(mark) else ():
            trees, at = np.unique(tree[len(left) + found], return_index=True)
            new = trees != tree[own]
            if new.any():
                links += [(left[own], right[x]) for x in found[at[new]]]
                tree[np.isin(tree, trees)] = tree[own]
    both = np.array(links, np.uint64).reshape(-1, 2)
    return both[both[:, 0] != both[:, 1]]


def _banded(bands: int, radius: int) -> list[int]:
    """Bit masks of every choice of ``bands - radius`` bands."""
    edges = [round(64 * k / bands) for k in range(bands + 1)]
    each = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(each, bands - radius)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def linked(marks: DataFrame, radius: int = MAX_DISTANCE, bands: int = 5, block: int = 4096) -> DataFrame:
    """Links ``(u, v)`` that join all fingerprints within ``radius`` bits, directly or through others.

    ``marks`` has one row per distinct ``fingerprint``.  More ``bands`` mean
    more copies of each fingerprint in smaller buckets.  No bucket is capped:
    a large one is compared block by block.
    """
    if not 0 < radius < bands:
        raise ValueError("bands must exceed the radius, and the radius must be at least 1")
    keys = F.array(*[F.lit(_signed(m)) for m in _banded(bands, radius)])
    spread = marks.select("fingerprint", F.posexplode(keys).alias("band", "mask")).select(
        "fingerprint", "band", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("part")
    )
    sizes = spread.groupBy("band", "part").count().where("count > 1")
    placed = spread.join(sizes, ["band", "part"]).withColumn("blocks", F.ceil(F.col("count") / block))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    pairs = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = pairs.select(
        "fingerprint", "band", "part", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own"
    )

    def compare(batch: pa.Table) -> pa.Table:
        marks = batch.column("fingerprint").to_numpy().view(np.uint64)
        own = batch.column("own").to_numpy()
        a, b = batch.column("a")[0].as_py(), batch.column("b")[0].as_py()
        both = forest(marks[own == a], marks[own == b], radius).view(np.int64)
        return pa.table({"u": both[:, 0], "v": both[:, 1]})

    return tasks.groupBy("band", "part", "a", "b").applyInArrow(compare, "u long, v long")


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bands: int = 5,
) -> DataFrame:
    """Each document's fingerprint and the near-duplicate component it belongs to.

    Returns ``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest key among all documents reachable over links of at most
    ``max_distance`` differing bits.  Null and empty texts have fingerprint
    zero.  Rows with a repeated key are all returned; a null key is carried
    along and never names a component unless all its members are null.  An
    empty table gives an empty result.
    """
    marked = store(with_fingerprints(docs, key, text, shingle_words), "fingerprints")
    marks = store(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct_fingerprints")
    trees = components(linked(marks.select("fingerprint"), max_distance, bands))
    rooted = marks.join(trees.select(F.col("u").alias("fingerprint"), "v"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("v", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings: int) -> DataFrame:
    """The documents with the smallest key of each near-duplicate component, columns unchanged.

    Of rows that repeat that key, all stay; so do rows without a key.
    """
    groups = near_duplicates(docs, key, text, **settings)
    extra = groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_extra_key")).distinct()
    return docs.join(extra, docs[key] == F.col("_extra_key"), "left_anti")
