"""Rearranges texts so that a model learns to fill in a missing middle.

A text is cut twice at drawn characters and its parts are put in another order
behind marks.  To find the cuts, a rolling hash splits the UTF-8 text into
chunks that depend only on the bytes around their ends, so a passage shared by
many texts gives the same chunks in all of them.  What a chunk adds to a text's
length is worked out once and remembered with the chunk itself:

- the number of characters that begin in it, and
- the bytes at its head that still belong to the character before.

Running totals of the first number say in which chunk a cut lies, and only that
chunk is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwatch.llm.stage import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
CHUNK_BITS = 8  # chunks of 256 bytes on average
_INNER = bytes(range(0x80, 0xC0))  # bytes that continue a character
# values whose run of one byte never ends a chunk
_GEAR = np.random.default_rng(11).integers(1, 0xFF00, 256).astype(np.uint16)


def chunks(text: bytes) -> list[bytes]:
    """The text cut after every place where the hash of the last 16 bytes starts with ``CHUNK_BITS`` zeros."""
    rolled = _GEAR[np.frombuffer(text, np.uint8)]
    for step in (1, 2, 4, 8):  # doubles the bytes that each value covers
        rolled[step:] += rolled[:-step] << np.uint16(step)
    ends = [*(np.flatnonzero(rolled >> np.uint16(16 - CHUNK_BITS) == 0) + 1).tolist(), len(text)]
    return [text[a:b] for a, b in zip([0, *ends], ends) if a < b]


class ChunkCounts:
    """Character counts of chunks seen before; chunks are compared byte by byte, never by hash alone."""

    def __init__(self, most_bytes: int = 64 << 20) -> None:
        self.most_bytes = most_bytes
        self.known: dict[bytes, tuple[int, int]] = {}
        self.held = 0

    def of(self, chunk: bytes) -> tuple[int, int]:
        """Characters that begin in the chunk, and bytes of the character before it."""
        found = self.known.get(chunk)
        if found is None:
            if self.held > self.most_bytes:
                self.known, self.held = {}, 0
            found = len(chunk.translate(None, _INNER)), len(chunk) - len(chunk.lstrip(_INNER))
            self.known[chunk] = found
            self.held += len(chunk)
        return found

    def measure(self, text: bytes) -> Measured:
        """The text with what is needed to find any of its characters."""
        parts = chunks(text)
        facts = np.array([self.of(c) for c in parts], np.int64).reshape(-1, 2)
        return Measured(text, parts, np.r_[0, np.cumsum(facts[:, 0])], facts[:, 1])


class Measured:
    """A text in chunks, the characters before each chunk, and each chunk's continued bytes."""

    def __init__(self, text: bytes, parts: list[bytes], before: np.ndarray, heads: np.ndarray) -> None:
        self.text, self.parts, self.before, self.heads = text, parts, before, heads
        self.starts = np.r_[0, np.cumsum([len(p) for p in parts])].astype(np.int64)
        self.length = int(before[-1])

    def byte_of(self, character: int) -> int:
        """Where a character begins; the length of the text for the one after the last."""
        if character >= self.length:
            return len(self.text)
        at = int(np.searchsorted(self.before, character, side="right")) - 1
        head, more = int(self.heads[at]), character - int(self.before[at])
        inside = self.parts[at][head:].decode("utf-8", "ignore")[:more] if more else ""
        return int(self.starts[at]) + head + len(inside.encode())


def rearrange(text: bytes, draws: tuple[int, ...], counts: ChunkCounts, share: int, suffix_first: int) -> tuple:
    """``(characters, form, prefix, middle, output)`` of one text for four drawn numbers."""
    whole = counts.measure(text)
    n = whole.length
    if not text or draws[2] % 100 >= share or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, last = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    a, b = whole.byte_of(first), whole.byte_of(last)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", first, last - first, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", first, last - first, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, share: int = 90, suffix_first: int = 20
) -> DataFrame:
    """Every text as a training example for filling in its middle.

    ``share`` percent of the texts are rearranged, ``suffix_first`` percent of
    these with the suffix in front.  ``seed`` and the key decide the draws, so
    reruns agree and rows with one key are cut alike.

    Returns ``key``, ``n`` (characters), ``form`` (``psm``, ``spm`` or
    ``plain``), ``prefix_chars``, ``middle_chars`` (null if plain) and
    ``output``.  Null and empty texts, and texts that hold one of the marks,
    stay as they are (null as empty text).  A null key draws like an empty one.
    An empty table gives an empty result.
    """
    kind = docs.schema[key].dataType.simpleString()
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    slim = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("body"), drawn.alias("drawn"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        for batch in slices(batches, "body"):
            rows = [
                rearrange(t or b"", tuple(int(d[i : i + 8], 16) for i in (0, 8, 16, 24)), counts, share, suffix_first)
                for t, d in zip(batch.column("body").to_pylist(), batch.column("drawn").to_pylist())
            ]
            n, form, prefix, middle, output = zip(*rows)
            yield pa.record_batch({
                "id": batch.column("id"), "n": pa.array(n, pa.int64()), "form": pa.array(form, pa.string()),
                "prefix_chars": pa.array(prefix, pa.int64()), "middle_chars": pa.array(middle, pa.int64()),
                "output": pa.array(output, pa.binary()),
            })

    made = slim.mapInArrow(run, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary")
    return made.withColumn("output", F.col("output").cast("string")).withColumnRenamed("id", key)


def restored(output: Column, form: Column) -> Column:
    """The text behind an example of ``fill_in_middle``."""
    parts = F.split(output, "<[PSM]>", -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    joined = {f: F.concat(*[F.get(parts, F.lit(i)) for i in places]) for f, places in order.items()}
    return F.when(form == "psm", joined["psm"]).when(form == "spm", joined["spm"]).otherwise(output)
