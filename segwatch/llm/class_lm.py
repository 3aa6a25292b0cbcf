"""Scores texts with a Brown class-based bigram model trained on the corpus.

A word's probability is that of its class after the previous word's class,
times the word's share of its class.  Exchange clustering finds the classes:

1. The most frequent words take turns, each moving to the class that makes the
   training text most likely, until none wants to move.
2. Every other training word then makes one such move into these classes.  Its
   neighbours are counted over the whole corpus, and it takes the class that
   makes them most likely.

Documents are coded in blocks that list each of their words once, so a block
exchanges its distinct words with the corpus and never its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwatch.llm.stage import slices, store

CLASSES = 64
LAST = CLASSES  # class of the end of a text
OTHER = CLASSES + 1  # words without a class: all but the frequent ones at first, later those that training lacks
FREQUENT = 2048  # words that take turns in changing their classes
BLOCK_BYTES = 16 << 20
END = xxhash.xxh64_intdigest(b"") - (1 << 64)  # stands for the end of a text; no word is empty
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def _blocks(docs: DataFrame, key: str, text: str, train: Column) -> DataFrame:
    """Documents coded in blocks: per token the number of its word in the block's word list."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "body", BLOCK_BYTES):
            texts = [b" ".join((t or b"").translate(LOWER).split()) for t in batch.column("body").to_pylist()]
            sizes = np.array([t.count(b" ") + 1 if t else 0 for t in texts], np.int64) + 1
            cut = pc.split_pattern(pa.array([t for t in texts if t], pa.large_binary()), b" ")
            words = cut.flatten().dictionary_encode()
            spelled = [xxhash.xxh64_intdigest(w) for w in words.dictionary.to_pylist()]
            ends = np.cumsum(sizes) - 1
            tokens = np.zeros(int(sizes.sum()), np.int32)
            inner = np.ones(len(tokens), bool)
            inner[ends] = False
            tokens[inner] = words.indices.to_numpy() + 1
            learned = np.repeat(batch.column("train").to_numpy(zero_copy_only=False).astype(bool), sizes)
            counts = np.bincount(tokens[learned], minlength=len(spelled) + 1)
            known = np.r_[np.int64(END), np.array(spelled, np.uint64).view(np.int64)]
            row = {
                "block": pa.array([block], pa.int64()), "keys": _one(batch.column("id")), "train": _one(batch.column("train")),
                "sizes": _one(pa.array(sizes)), "tokens": pa.array([_planes(tokens)], pa.binary()),
                "words": _one(pa.array(known)), "counts": _one(pa.array(counts)),
            }
            yield pa.record_batch(row)
            block += 1

    slim = docs.select(
        F.col(key).alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text).cast("binary").alias("body")
    )
    return slim.mapInArrow(
        run,
        f"block long, keys array<{kind}>, train array<boolean>, sizes array<long>, tokens binary, words array<long>, "
        "counts array<long>",
    )


def _planes(values: np.ndarray) -> bytes:
    """All first bytes of the values, then all second ones and so on; the upper ones hardly vary and compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(planes: bytes, kind: type) -> np.ndarray:
    """The values behind ``_planes``."""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _one(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _frequent(blocks: DataFrame, most: int) -> np.ndarray:
    """About the ``most`` most frequent training words, in ascending order.

    Each block names its own most frequent words, and those with the highest
    sums are taken.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, counts in zip(batch.column("words"), batch.column("counts")):
                word, n = words.values.to_numpy()[1:], counts.values.to_numpy()[1:]  # without the end
                first = np.lexsort((word, -n))[:most]
                yield pa.record_batch([pa.array(word[first]), pa.array(n[first])], ["word", "n"])

    named = blocks.select("words", "counts").mapInArrow(run, "word long, n long").where("n > 0")
    best = named.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return np.array(sorted(r["word"] for r in best.collect()), np.int64)


def _lookup(words: np.ndarray, known: np.ndarray, values: np.ndarray, other: int) -> np.ndarray:
    """The value of each word that the ascending list ``known`` holds, ``other`` for the rest."""
    if not len(known):
        return np.full(len(words), other)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, values[at], other)


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: the row, and per token its word and the word before it; then the document sizes."""
    for batch in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
        row = {c: batch.column(c)[0] for c in batch.schema.names}
        tokens = _values(row["tokens"].as_py(), np.int32)
        yield row, tokens, np.r_[tokens[:0], np.roll(tokens, 1)], row["sizes"].values.to_numpy()  # texts begin after an end


def _learned(row: dict, sizes: np.ndarray) -> np.ndarray:
    """Which tokens belong to training texts."""
    return np.repeat(row["train"].values.to_numpy(zero_copy_only=False).astype(bool), sizes)


def _bigrams(blocks: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each frequent word, the end and any other word (the last two codes) follow each other in training."""
    width = len(frequent) + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * width, np.int64)
        for row, tokens, before, sizes in _streams(batches):
            code = _lookup(row["words"].values.to_numpy(), frequent, np.arange(len(frequent)), width - 1)
            code[0] = width - 2
            learned = _learned(row, sizes)
            total += np.bincount(code[before[learned]] * width + code[tokens[learned]], minlength=width * width)
        lines = total.reshape(width, width)
        used = np.flatnonzero(lines.any(1))
        yield pa.record_batch(
            [pa.array(used, pa.int32()), pa.array([r.astype(np.int32).tobytes() for r in lines[used]], pa.binary())],
            ["code", "line"],
        )

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int32).astype(np.int64) for x in rows.column("line"))
        return pa.table({"code": rows.column("code")[:1], "line": pa.array([total.tobytes()], pa.binary())})

    lines = blocks.select("tokens", "words", "sizes", "train").mapInArrow(count, "code int, line binary")
    matrix = np.zeros((width, width), np.int64)
    for row in lines.groupBy("code").applyInArrow(add, "code int, line binary").collect():
        matrix[row["code"]] = np.frombuffer(row["line"], np.int64)
    return matrix


def affinities(table: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """What one neighbour adds to the log likelihood of a word in each class.

    ``table[a, b]`` counts class b after class a.  The first half of the lines
    is for the class before the word, the second for the class after it.
    """
    total = max(1, table.sum())
    leads, follows = table.sum(1), table.sum(0)
    expected = np.outer(leads, follows) / total
    lift = np.log((table + smoothing * np.maximum(expected, 1e-9)) / (np.maximum(expected, 1e-9) * (1 + smoothing)))
    return np.r_[lift[:, :CLASSES], lift.T[:, :CLASSES]]


def _asked(blocks: DataFrame, frequent: np.ndarray, own: np.ndarray) -> DataFrame:
    """``(block, pos, word, n, near)``: every word of every block with its count and its neighbours' classes in training."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, tokens, before, sizes in _streams(batches):
            words = row["words"].values.to_numpy()
            kind = _lookup(words, frequent, own, OTHER).astype(np.uint8)
            rare = kind == OTHER
            kind[0], rare[0] = LAST, False
            learned = _learned(row, sizes)
            word, last = tokens[learned], before[learned]
            left, right = rare[word], rare[last]
            about = np.r_[word[left], last[right]]
            near = np.r_[kind[last[left]], kind[word[right]] + np.uint8(OTHER + 1)]
            near = near[np.argsort(about, kind="stable")]
            ends = np.r_[0, np.cumsum(np.bincount(about, minlength=len(words)))].astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(near.tobytes())])
            made = pa.record_batch({
                "block": pa.array(np.full(len(words), row["block"].as_py())), "pos": np.arange(len(words), dtype=np.int32),
                "word": words, "n": row["counts"].values, "near": packed,
            })
            yield from (made.slice(i, 1 << 16) for i in range(0, len(words), 1 << 16))

    return blocks.mapInArrow(run, "block long, pos int, word long, n long, near binary")


def _classed(asked: DataFrame, frequent: np.ndarray, own: np.ndarray, fit: np.ndarray) -> DataFrame:
    """``(block, pos, n, code, first)``: the corpus count and class of every word of every block.

    ``first`` marks one row of each word.  The rows of one word are held
    together: some 20 bytes and its neighbours for each block.
    """

    def decide(rows: pa.Table) -> pa.RecordBatch:
        word = rows.column("word").to_numpy()
        first = np.r_[True, word[1:] != word[:-1]]
        at = np.cumsum(first) - 1
        n = np.add.reduceat(rows.column("n").to_numpy(), np.flatnonzero(first))
        near = rows.column("near").combine_chunks()
        sizes = pc.binary_length(near).to_numpy()
        seen = np.frombuffer(b"".join(near.to_pylist()), np.uint8)
        counts = np.bincount(np.repeat(at, sizes) * len(fit) + seen, minlength=len(n) * len(fit))
        best = np.argmax(np.round(counts.reshape(-1, len(fit)) @ fit, 6), 1)  # ties go to the first class
        code = _lookup(word[first], frequent, own, -1)
        code = np.where(code >= 0, code, np.where(n > 0, best, OTHER))
        code[word[first] == END] = LAST
        return pa.record_batch({
            "block": rows.column("block").combine_chunks(), "pos": rows.column("pos").combine_chunks(), "n": n[at],
            "code": code[at].astype(np.int32), "first": first,
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows of the last word so far
        for batch in batches:
            word = batch.column("word").to_numpy()
            if not len(word):
                continue
            if held and word[-1] != held[0].column("word")[0].as_py():
                start = int(np.searchsorted(word, word[-1]))
                yield decide(pa.Table.from_batches([*held, batch.slice(0, start)]))
                held = [batch.slice(start)]
            else:
                held.append(batch)
        if held:
            yield decide(pa.Table.from_batches(held))

    ordered = asked.repartition("word").sortWithinPartitions("word")
    return ordered.mapInArrow(run, "block long, pos int, n long, code int, first boolean")


def _known(blocks: DataFrame, classed: DataFrame) -> DataFrame:
    """The blocks with the corpus count and class of each of their words.

    ``types``, ``once`` and ``twice`` add up, over all blocks, to the distinct
    training words of each class and to the words that training has once and twice.
    """

    def gather(rows: pa.Table) -> pa.Table:
        order = np.argsort(rows.column("pos").to_numpy())
        n, code = (rows.column(c).to_numpy()[order] for c in ("n", "code"))
        new = rows.column("first").to_numpy()[order] & (n > 0)
        return pa.table({
            "block": rows.column("block")[:1], "seen": pa.array([_planes(n)], pa.binary()),
            "codes": pa.array([code.astype(np.uint8).tobytes()], pa.binary()),
            "types": _one(pa.array(np.bincount(code[new], minlength=OTHER + 1))),
            "once": pa.array([int((n[new] == 1).sum())]), "twice": pa.array([int((n[new] == 2).sum())]),
        })

    schema = "block long, seen binary, codes binary, types array<long>, once long, twice long"
    found = classed.groupBy("block").applyInArrow(gather, schema)
    return store(blocks.drop("words", "counts").join(found, "block"), "known_blocks")


def _class_table(known: DataFrame) -> np.ndarray:
    """How often each class follows each other class in training."""
    width = OTHER + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * width, np.int64)
        for row, tokens, before, sizes in _streams(batches):
            code, learned = np.frombuffer(row["codes"].as_py(), np.uint8).astype(np.int64), _learned(row, sizes)
            total += np.bincount(code[before[learned]] * width + code[tokens[learned]], minlength=width * width)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["cell", "n"])

    cells = known.select("tokens", "codes", "sizes", "train").mapInArrow(count, "cell long, n long")
    table = np.zeros(width * width, np.int64)
    for row in cells.groupBy("cell").agg(F.sum("n").alias("n")).collect():
        table[row["cell"]] = row["n"]
    return table.reshape(width, width)


def _f(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, movable: int, classes: int, sweeps: int = 5) -> np.ndarray:
    """Class of every code after exchange clustering of the first ``movable`` codes.

    ``pairs[v, w]`` counts w after v.  The other codes keep a class each.  A
    code moves to the class with the greatest likelihood, ties to the first.
    """
    pairs = pairs.astype(float)
    own = np.r_[np.arange(movable) % classes, classes + np.arange(len(pairs) - movable)]
    total = int(own.max()) + 1
    member = np.eye(total)[own]
    after, ahead = pairs @ member, pairs.T @ member  # per code: classes that follow it, and that stand before it
    table = member.T @ after
    follows, leads = pairs.sum(1), pairs.sum(0)
    for _ in range(sweeps):
        moved = 0
        for w in np.flatnonzero(follows[:movable] + leads[:movable]):
            old, twice = own[w], pairs[w, w]
            right, left = after[w].copy(), ahead[w].copy()
            right[old] -= twice
            left[old] -= twice
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= twice
            r, c = np.flatnonzero(right), np.flatnonzero(left)
            rows, columns = table[:classes, r], table[c, :classes]
            gain = (_f(rows + right[r]) - _f(rows)).sum(1) + (_f(columns + left[c, None]) - _f(columns)).sum(0)
            at = np.arange(classes)  # the cell that both a row and a column change
            corner, over, down = table[at, at], right[at], left[at]
            gain += _f(corner + over + down + twice) - _f(corner + over) - _f(corner + down) + _f(corner)
            gain -= _f(table[:classes].sum(1) + follows[w]) - _f(table[:classes].sum(1))
            gain -= _f(table[:, :classes].sum(0) + leads[w]) - _f(table[:, :classes].sum(0))
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            table[new] += right
            table[:, new] += left
            table[new, new] += twice
            if new != old:
                own[w], moved = new, moved + 1
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                ahead[:, old] -= pairs[w]
                ahead[:, new] += pairs[w]
        if not moved:
            break
    return own


@dataclass
class Model:
    """Log10 probabilities of the classes, and what emission needs."""

    steps: np.ndarray  # log10 P(class | class before)
    sizes: np.ndarray  # log10 of the training tokens in each class
    unseen: np.ndarray  # log10 P(a word that training lacks | class before)
    discount: float

    @classmethod
    def fit(cls, table: np.ndarray, types: np.ndarray, discount: float, smoothing: float = 5.0) -> Model:
        """``table[a, b]`` counts class b after class a; ``types`` is the number of distinct words in each class."""
        tokens = table.sum(0)
        share = tokens / max(1.0, tokens.sum())
        steps = (table + smoothing * share) / (table.sum(1, keepdims=True) + smoothing)
        left = steps @ (discount * types / np.maximum(tokens, 1))
        with np.errstate(divide="ignore"):
            return cls(np.log10(steps), np.log10(np.maximum(tokens, 1)), np.log10(np.maximum(left, 1e-12)), discount)

    def score(self, seen: np.ndarray, own: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Log10 probability of each token from its training count, its class and the class before it."""
        with np.errstate(divide="ignore", invalid="ignore"):
            known = self.steps[last, own] + np.log10(seen - self.discount) - self.sizes[own]
        return np.where(seen > 0, known, self.unseen[last])


def score_texts(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text", most_frequent: int = FREQUENT) -> DataFrame:
    """Log10 probability of every whole text under a model of the rows where ``train`` holds.

    ``most_frequent`` words take turns in exchange clustering; all others join
    their classes by one exchange each.

    Returns ``key``, ``trained``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that occur in training), ``train_tokens``, ``base_score`` (a
    smoothed unigram model, for comparison) and ``score``; perplexity is
    ``10 ** (-score / n_tokens)``.  Words are runs without ASCII white space,
    lower-cased in A-Z.  Null and empty texts are an end alone, and without
    training texts every token counts as unknown.  Repeated rows count each
    time, and an empty table gives an empty result.  Words are matched by
    64-bit hashes.
    """
    blocks = store(_blocks(docs, key, text, train), "word_blocks")
    frequent = _frequent(blocks, most_frequent)
    pairs = _bigrams(blocks, frequent)
    own = exchange(pairs, len(frequent), CLASSES)
    member = np.eye(OTHER + 1)[own]
    fit = affinities(member.T @ pairs @ member)
    known = _known(blocks, _classed(_asked(blocks, frequent, own[:-2]), frequent, own[:-2], fit))
    facts = known.agg(F.sum("once").alias("once"), F.sum("twice").alias("twice")).first()
    types = np.zeros(OTHER + 1, np.int64)
    for row in known.select(F.posexplode("types").alias("code", "k")).groupBy("code").agg(F.sum("k").alias("k")).collect():
        types[row["code"]] = row["k"]
    table = _class_table(known)
    tokens = int(table.sum())
    discount = min(0.9, (facts["once"] or 0) / max(1, (facts["once"] or 0) + 2 * (facts["twice"] or 0)))
    shared = docs.sparkSession.sparkContext.broadcast(Model.fit(table, types, discount) if tokens else None)
    floor = tokens + 0.1 * (int(types.sum()) + 1)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for row, words, before, lengths in _streams(batches):
            seen = _values(row["seen"].as_py(), np.int64)[words]
            code = np.frombuffer(row["codes"].as_py(), np.uint8)
            first = np.cumsum(lengths) - lengths
            base = np.add.reduceat(np.log10((seen + 0.1) / floor), first)
            yield pa.record_batch({
                "id": row["keys"].values, "trained": row["train"].values, "n_tokens": lengths,
                "n_known": np.add.reduceat((seen > 0).astype(np.int64), first),
                "train_tokens": np.full(len(lengths), tokens, np.int64), "base_score": base,
                "score": np.add.reduceat(model.score(seen, code[words], code[before]), first) if model else base,
            })

    scored = known.select("keys", "train", "sizes", "tokens", "seen", "codes").mapInArrow(
        run, f"id {kind}, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumnRenamed("id", key)
