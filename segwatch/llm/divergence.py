"""Audits how far the sources of each language differ in their words.

1. Every language keeps the terms that enough of its documents hold, counted
   exactly over the whole corpus.
2. The kept terms are dealt into shards, each with a minimal perfect hash: the
   terms of a shard fill its slots without gaps.  Every slot also stores its
   term, so a word that was not kept is told apart from the term whose slot it
   hits.
3. The shards are broadcast and the corpus is counted again, now into dense
   arrays with a number per slot for each source.  A broadcast has a fixed
   size: a larger vocabulary takes several, each with a scan of its own.
4. One task per shard compares all sources of its language.

All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segwatch.llm.stage import slices, store

SCALE = 1_000_000_000
SHARD_TERMS = 1 << 15
BROADCAST_BYTES = 128 << 20
COUNTER_BYTES = 64 << 20
BLOCK_BYTES = 8 << 20
SEED = 42  # of Spark's xxhash64
#: Letters and non-ASCII bytes, lower-cased in A-Z; all others part terms.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


class PerfectHash:
    """A minimal perfect hash in levels: a key that has a bit to itself takes it, the others try the next level.

    A key's slot is the number of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels  # bits, 64 to a word
        self.before = []  # bits set ahead of each word
        total = 0
        for words in levels:
            ones = np.bitwise_count(words).astype(np.int64)
            self.before.append(total + np.cumsum(ones) - ones)
            total += int(ones.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` are distinct 64-bit hashes."""
        levels: list[np.ndarray] = []
        while len(keys):
            width = -(-len(keys) // 32)  # words; two bits for each key
            place = cls._place(keys, len(levels), width)
            alone = np.bincount(place, minlength=width * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[place]]
        return cls(levels)

    @staticmethod
    def _place(keys: np.ndarray, level: int, width: int) -> np.ndarray:
        salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        mixed = (keys ^ salt) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(width * 64)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 or any slot for one that was not built in."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (words, before) in enumerate(zip(self.levels, self.before)):
            place = self._place(keys[left], level, len(words))
            word, bit = words[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (before[place >> 6] + lower)[hit]
            left = left[~hit]
        return found


def _hashes(terms: pa.Array, seed: int = SEED) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(t, seed) for t in terms.to_pylist()], np.uint64)


@dataclass
class Shard:
    """Some kept terms of a language, each stored in its slot."""

    seed: int
    index: PerfectHash
    terms: pa.Array

    @classmethod
    def build(cls, terms: pa.Array) -> Shard:
        seed, hashes = SEED, _hashes(terms)
        while len(np.unique(hashes)) < len(hashes):  # two terms with one hash
            seed += 1
            hashes = _hashes(terms, seed)
        index = PerfectHash.build(hashes)
        return cls(seed, index, terms.take(pa.array(np.argsort(index.slots(hashes)))))

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Slots of ``words``, -1 for those that the shard does not hold."""
        slots = self.index.slots(hashes if self.seed == SEED else _hashes(words, self.seed))
        same = pc.equal(self.terms.take(pa.array(np.maximum(slots, 0))), words).to_numpy(zero_copy_only=False)
        return np.where(same, slots, -1)


def _words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of a batch, and for each of its words the row and the number among the distinct ones."""
    folded = pa.array([(t or b"").translate(LETTERS) for t in batch.column("body").to_pylist()], pa.large_binary())
    cut = pc.split_pattern(folded, b" ")
    row = np.repeat(np.arange(len(folded)), np.diff(cut.offsets.to_numpy()))
    coded = cut.flatten().cast(pa.binary()).dictionary_encode()
    word = coded.indices.to_numpy()
    gap = pc.index(coded.dictionary, pa.scalar(b"", coded.dictionary.type)).as_py()
    real = word != gap
    return coded.dictionary, row[real], word[real].astype(np.int64)


def _texts(docs: DataFrame, text: str, language: str, source: str) -> DataFrame:
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((language, "lang"), (source, "source"))]
    return docs.select(*filled, F.col(text).cast("binary").alias("body"))


def kept_terms(texts: DataFrame, least: int) -> DataFrame:
    """``(lang, term)`` for the terms that at least ``least`` documents of a language hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body", BLOCK_BYTES):
            words, row, word = _words(batch)
            langs = batch.column("lang").dictionary_encode()
            once = np.unique(row * len(words) + word)  # a document counts once
            cells, n = np.unique(
                langs.indices.to_numpy()[once // len(words)].astype(np.int64) * len(words) + once % len(words), return_counts=True
            )
            yield pa.record_batch({
                "lang": langs.dictionary.take(pa.array(cells // len(words))),
                "term": words.take(pa.array(cells % len(words))), "n": n,
            })

    found = texts.select("lang", "body").mapInArrow(run, "lang string, term binary, n long")
    return found.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", "term")


def _sharded(terms: DataFrame) -> DataFrame:
    """The terms of each shard in slot order, with the number of shards of the language."""
    sizes = terms.groupBy("lang").agg(F.count("*").alias("kept"))  # one row per language
    parts = F.ceil(F.col("kept") / SHARD_TERMS).cast("int")
    dealt = terms.join(sizes, "lang").select(
        "lang", "kept", parts.alias("parts"), F.pmod(F.xxhash64("term"), parts).cast("int").alias("shard"), "term"
    )

    def build(rows: pa.Table) -> pa.Table:
        made = Shard.build(rows.column("term").combine_chunks())
        row = {c: rows.column(c)[:1] for c in ("lang", "kept", "parts", "shard")}
        sizes = pc.binary_length(made.terms).to_numpy().astype("<i4")
        return pa.table(row | {
            "seed": pa.array([made.seed], pa.int32()), "levels": pa.array([[w.tobytes() for w in made.index.levels]], pa.list_(pa.binary())),
            "sizes": pa.array([sizes.tobytes()], pa.binary()), "spelled": pa.array([b"".join(made.terms.to_pylist())], pa.binary()),
        })

    schema = (
        "lang string, kept long, parts int, shard int, seed int, levels array<binary>, sizes binary, spelled binary"
    )
    return store(dealt.groupBy("lang", "shard").applyInArrow(build, schema), "term_shards")


def _unpacked(sizes: bytes | None, spelled: bytes | None) -> pa.Array:
    ends = np.r_[0, np.cumsum(np.frombuffer(sizes or b"", "<i4"))].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(spelled or b"")])


class Vocabulary:
    """The broadcast shards of one language; their slots are numbered on from shard to shard."""

    def __init__(self, rows: list[tuple]) -> None:
        self.parts = rows[0][1]
        self.numbers = np.array([r[2] for r in rows], np.int32)
        self.shards = [
            Shard(seed, PerfectHash([np.frombuffer(w, np.uint64) for w in levels]), _unpacked(sizes, spelled))
            for _, _, _, seed, levels, sizes, spelled in rows
        ]
        self.firsts = np.r_[0, np.cumsum([len(s.terms) for s in self.shards])]

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Place of each word, -1 for those not held."""
        found = np.full(len(words), -1)
        part = np.mod(hashes.view(np.int64), self.parts)
        for number, shard, first in zip(self.numbers, self.shards, self.firsts):
            mine = np.flatnonzero(part == number)
            slots = shard.find(words.take(pa.array(mine)), hashes[mine])
            found[mine] = np.where(slots < 0, -1, slots + first)
        return found

    def counted(self, lang: str, source: str, total: np.ndarray) -> pa.RecordBatch:
        """The places of a counter that are in use, by shard and slot."""
        place = np.flatnonzero(total)
        at = np.searchsorted(self.firsts, place, side="right") - 1
        return pa.record_batch({
            "lang": pa.array([lang] * len(place), pa.string()), "source": pa.array([source] * len(place), pa.string()),
            "shard": self.numbers[at], "slot": (place - self.firsts[at]).astype(np.int32), "n": total[place],
        })


def _recount(texts: DataFrame, shards: list) -> DataFrame:
    """``(lang, source, shard, slot, n)``: occurrences of the terms of some shards."""
    shared = texts.sparkSession.sparkContext.broadcast([tuple(s) for s in shards])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {lang: Vocabulary(list(rows)) for lang, rows in groupby(shared.value, lambda r: r[0])}
        counters: dict[tuple[str, str], np.ndarray] = {}
        held = 0
        for batch in slices(batches, "body", BLOCK_BYTES):
            words, row, word = _words(batch)
            groups = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
            names = sorted(g for g in set(groups) if g[0] in known)
            number = {name: i for i, name in enumerate(names)}
            own = np.array([number.get(g, -1) for g in groups])[row]
            cells, n = np.unique((own * len(words) + word)[own >= 0], return_counts=True)
            cuts = np.searchsorted(cells, np.arange(len(names) + 1) * len(words))
            hashes = _hashes(words)
            for lang, numbers in groupby(range(len(names)), lambda i: names[i][0]):
                some = list(numbers)
                used = np.unique(cells[cuts[some[0]] : cuts[some[-1] + 1]] % len(words))  # only this language's words
                place = np.full(len(words), -1)
                place[used] = known[lang].find(words.take(pa.array(used)), hashes[used])
                for i in some:
                    if names[i] not in counters:
                        counters[names[i]] = np.zeros(known[lang].firsts[-1], np.int64)
                        held += counters[names[i]].nbytes
                    at = place[cells[cuts[i] : cuts[i + 1]] - i * len(words)]
                    counters[names[i]][at[at >= 0]] += n[cuts[i] : cuts[i + 1]][at >= 0]
                    if held > COUNTER_BYTES:
                        yield from (known[g[0]].counted(*g, total) for g, total in counters.items())
                        counters, held = {}, 0
        yield from (known[g[0]].counted(*g, total) for g, total in counters.items())

    return texts.mapInArrow(run, "lang string, source string, shard int, slot int, n long")


def _passes(shards: DataFrame) -> Iterator[list]:
    """Shards in groups of at most ``BROADCAST_BYTES``, one shard at least."""
    size = F.length("sizes") + F.length("spelled")
    rows = shards.select("lang", "shard", size.alias("size")).orderBy("lang", "shard").toLocalIterator()
    group: list = []
    total = 0
    for row in rows:
        if group and total + row["size"] > BROADCAST_BYTES:
            yield group
            group, total = [], 0
        group.append((row["lang"], row["shard"]))
        total += row["size"]
    if group:
        yield group


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * counts / totals), exactly, for counts up to their totals."""
    whole, rest = np.zeros_like(counts), counts
    for _ in range(3):  # three digits at a time, so that nothing overflows
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return whole + 1


def divergence(
    docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source", least: int = 3, most_terms: int = 200
) -> DataFrame:
    """How much every source of a language differs from its other sources, and by which terms.

    With p the share of a term in a source and q that in what it is compared
    with, both in billionths and smoothed by one occurrence, a term counts
    floor((p - q)**2 / q).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has each other source as item and the sum over all kept terms
    as value.  Part ``term`` has the ``most_terms`` terms that stand out most
    from the language as a whole.  Ties are ranked by item.

    Null texts, languages and sources are empty strings.  A source without
    terms is compared like any other.  Repeated rows count each time, and an
    empty table gives an empty result.
    """
    texts = _texts(docs, text, language, source)
    shards = _sharded(store(kept_terms(texts, least), "kept_terms"))
    counts = None
    for group in _passes(shards):
        wanted = docs.sparkSession.createDataFrame(group, "lang string, shard int")
        held = shards.join(F.broadcast(wanted), ["lang", "shard"]).orderBy("lang", "shard").select(
            "lang", "parts", "shard", "seed", "levels", "sizes", "spelled"
        ).collect()
        part = store(_recount(texts, held).groupBy("lang", "shard", "slot", "source").agg(F.sum("n").alias("n")), "recounted")
        counts = part if counts is None else counts.unionByName(part)
    if counts is None:
        counts = docs.sparkSession.createDataFrame([], "lang string, shard int, slot int, source string, n long")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    sources = groups.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources")
    )
    sides = sources.join(shards.drop("parts", "seed", "levels"), "lang", "left").fillna(0, ["shard", "kept"])
    found = counts.groupBy("lang", "shard").cogroup(sides.groupBy("lang", "shard")).applyInArrow(
        lambda left, right: _compared(left, right, most_terms), "lang string, source string, part string, item binary, value long"
    )
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= most_terms))
    return ranked.withColumn("item", F.col("item").cast("string"))


def _compared(counts: pa.Table, side: pa.Table, most_terms: int) -> pa.Table:
    """What one shard adds to the sums between sources, and its best terms for each source."""
    row = side.to_pylist()[0]
    names, totals = [s["source"] for s in row["sources"]], np.array([s["total"] for s in row["sources"]], np.int64)
    terms = _unpacked(row["sizes"], row["spelled"])
    table = np.zeros((len(names), len(terms)), np.int64)
    at = pc.index_in(counts.column("source"), pa.array(names, pa.string())).to_numpy()
    table[at, counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
    p = shares(table + 1, totals[:, None] + row["kept"]) if len(terms) else table
    q = shares(table.sum(0) + 1, totals.sum() + row["kept"]) if len(terms) else table.sum(0)
    columns: dict[str, list] = {"source": [], "part": [], "item": [], "value": []}

    def add(source: str, part: str, items: list[bytes], values: list[int]) -> None:
        for name, given in zip(columns, ([source] * len(items), [part] * len(items), items, values)):
            columns[name] += given

    for i, name in enumerate(names):
        gaps = p[i] - p
        far = (gaps * gaps // p).sum(1)
        others = [k for k in range(len(names)) if k != i]
        add(name, "pair", [names[k].encode() for k in others], far[others].tolist())
        more = np.flatnonzero((table[i] > 0) & (p[i] > q))
        value = (p[i] - q)[more] ** 2 // q[more]
        if len(more) > most_terms:  # all that tie with the last one stay
            enough = value >= np.partition(value, -most_terms)[-most_terms]
            more, value = more[enough], value[enough]
        add(name, "term", terms.take(pa.array(more)).to_pylist(), value.tolist())
    kinds = {"source": pa.string(), "part": pa.string(), "item": pa.binary(), "value": pa.int64()}
    made = {c: pa.array(v, kinds[c]) for c, v in columns.items()}
    return pa.table({"lang": pa.array([row["lang"]] * len(made["value"]), pa.string())} | made)
