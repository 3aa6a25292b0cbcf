"""Quality classifier trained by co-training on two views of a document.

One classifier reads the text: which telling words occur, and how the text is
built.  The other reads the metadata: source, language and length.  In every
round each classifier labels the unlabelled documents it is sure of, and the
other learns from them.  The two calibrated opinions are then combined.

Two properties are learned apart, low quality and toxicity, because different
words and different sources give them away.

Training uses at most ``SAMPLE`` labelled and as many unlabelled documents;
every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwatch.llm.decontaminate import FOLD
from segwatch.llm.stage import slices, store

SAMPLE = 10_000
WORDS = 100
SURE = 0.95
ROUNDS = 3
BUCKETS = 64
SHAPES = 9
_CAPITALS = bytes(range(65, 91))
_SIGNS = b"!#$%&*+/<=>@\\^_`{|}~"


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(FOLD).split()


def text_view(text: bytes, known: dict[bytes, int]) -> np.ndarray:
    """Form of the text, then which known words occur in it."""
    row = np.zeros(SHAPES + len(known), np.float32)
    words, size = words_of(text), max(1, len(text))
    distinct = set(words)
    pieces = max(1, len(text.split()))
    upper = len(text) - len(text.translate(None, _CAPITALS))
    signs = size - len(text.translate(None, _SIGNS))
    repeats = sum(a == b for a, b in zip(words, words[1:])) / max(1, len(words))
    row[:SHAPES] = (
        min(1, 10 * upper / size), upper / size, min(1, 5 * signs / size), signs / pieces, 3 * repeats,
        1 - len(distinct) / max(1, len(words)), min(4, size / pieces / 5), float(len(words) < 20), 3 * text.count(b"|") / pieces,
    )
    for word in distinct & known.keys():
        row[SHAPES + known[word]] = 1
    return row


def meta_view(fields: tuple) -> np.ndarray:
    """Hashed text fields and the logarithm of the numeric ones; missing values have a bucket of their own."""
    row = np.zeros(BUCKETS + 1, np.float32)
    for n, value in enumerate(fields):
        if isinstance(value, (int, float)) and np.isfinite(value):
            size = min(15, int(np.log2(1 + abs(value))))
            row[hash((n, size)) % BUCKETS] = 1
            row[BUCKETS] += np.log1p(abs(value)) / 10
        else:
            row[xxhash.xxh64_intdigest(str(value).encode(), n) % BUCKETS] = 1
    return row


def fit(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None, penalty: float = 0.2) -> np.ndarray:
    """Weights of a logistic regression (the last one is the intercept), by Newton steps."""
    x = np.column_stack([rows, np.ones(len(rows))]).astype(float)
    own, beta = np.ones(len(x)) if weights is None else weights, np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (own * (labels - p)) - ridge * beta
        curve = (x * (own * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        beta += step * min(1, 10 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    return beta


def logits(rows: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return rows @ beta[:-1] + beta[-1]


def chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class CoTrained:
    """Both classifiers of one property, and how their opinions are combined."""

    views: list[np.ndarray] = field(default_factory=list)
    mixed: np.ndarray = field(default_factory=lambda: np.zeros(3))

    @classmethod
    def train(cls, known: list[np.ndarray], labels: np.ndarray, pool: list[np.ndarray], rounds: int = ROUNDS) -> CoTrained:
        """``known`` and ``pool`` hold one matrix per view, of labelled and unlabelled documents.

        A fifth of the labelled documents is held out to calibrate and combine.
        """
        held = np.arange(len(labels)) % 5 == 4
        if not len(labels) or labels[~held].min(initial=1) == labels[~held].max(initial=0):
            share = (labels.sum() + 0.5) / (len(labels) + 1)
            return cls([np.zeros(v.shape[1] + 1) for v in known], np.array([0, 0, np.log(share / (1 - share))]))
        guesses: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, int), np.zeros(0))] * 2
        views: list[np.ndarray] = []
        for _ in range(rounds + 1):
            views = []
            for view, (at, said) in enumerate(guesses):
                rows = np.concatenate([known[view][~held], pool[view][at]])
                trust = np.r_[np.ones((~held).sum()), np.full(len(at), 0.5)]
                views.append(fit(rows, np.r_[labels[~held], said], trust))
            told = []
            for view, beta in enumerate(views):
                scale = fit(logits(known[view][held], beta)[:, None], labels[held], penalty=0.1)
                p = chance(logits(logits(pool[view], beta)[:, None], scale))
                sure = np.flatnonzero(np.maximum(p, 1 - p) >= SURE)
                told.append((sure, (p[sure] > 0.5).astype(float)))
            guesses = told[::-1]  # each view learns from the other
        both = np.column_stack([logits(known[view][held], beta) for view, beta in enumerate(views)])
        return cls(views, fit(both, labels[held], penalty=0.1))

    def probability(self, rows: list[np.ndarray]) -> np.ndarray:
        return chance(logits(np.column_stack([logits(r, b) for r, b in zip(rows, self.views)]), self.mixed))


def _telling_words(sample: DataFrame, target: str, count: int) -> list[bytes]:
    """Words whose presence says most about the label (largest likelihood ratio)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body"):
            pairs = [(w, y) for t, y in zip(*(batch.column(c).to_pylist() for c in ("body", target))) for w in set(words_of(t or b""))]
            yield pa.record_batch([pa.array([p[0] for p in pairs], pa.binary()), pa.array([p[1] for p in pairs], pa.int32())], ["word", "y"])

    seen = sample.where(F.col(target).isNotNull()).select("body", target).mapInArrow(run, "word binary, y int")
    whole = sample.agg(F.count(target).alias("n"), F.sum(target).alias("k")).first()
    if not whole["k"] or whole["k"] == whole["n"]:
        return []
    n, k, share = F.col("n"), F.col("k"), whole["k"] / whole["n"]
    rate = (k + 0.5) / (n + 1)
    gain = k * F.log(rate / share) + (n - k) * F.log((1 - rate) / (1 - share))
    found = seen.groupBy("word").agg(F.count("*").alias("n"), F.sum("y").alias("k")).where("n > 2")
    return [bytes(r["word"]) for r in found.orderBy(F.desc(gain), "word").limit(count).collect()]


def _views(texts: list, metas: list, known: dict[bytes, int]) -> list[np.ndarray]:
    return [
        np.array([text_view(t or b"", known) for t in texts], np.float32).reshape(-1, SHAPES + len(known)),
        np.array([meta_view(m) for m in metas], np.float32).reshape(-1, BUCKETS + 1),
    ]


@dataclass
class Scorer:
    """The probability of 1 for each property, from texts and their metadata."""

    words: dict[bytes, int]
    models: list[CoTrained]

    def __call__(self, texts: list, metas: list) -> list[np.ndarray]:
        views = _views(texts, metas, self.words)
        return [m.probability(views) for m in self.models]


def learn(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
    meta: tuple[str, ...] = ("source", "lang", "n_chars"), targets: tuple[str, ...] = ("quality", "toxic"),
) -> Scorer:
    """Co-trained classifiers for each of ``targets``, columns of 0, 1 or null in ``labels``."""
    slim = docs.select(F.col(key).alias("id"))
    wanted = labels.select(F.col(key).alias("id"), *[F.col(t).cast("int") for t in targets]).dropDuplicates(["id"])
    order = (F.xxhash64("id"), "id")
    labelled = slim.join(wanted, "id").withColumn("labelled", F.lit(True)).orderBy(*order).limit(SAMPLE)
    others = slim.join(wanted, "id", "left_anti").select("id", *[F.lit(None).cast("int").alias(t) for t in targets])
    chosen = labelled.unionByName(others.where("id IS NOT NULL").withColumn("labelled", F.lit(False)).orderBy(*order).limit(SAMPLE))
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("body"), F.struct(*meta).alias("meta"))
    sample = store(rows.join(F.broadcast(chosen.dropDuplicates(["id"])), "id"), "sample")  # at most 2 * SAMPLE rows
    words = {w: n for n, w in enumerate(sorted({w for t in targets for w in _telling_words(sample, t, WORDS)}))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body"):
            metas = [tuple(m.values()) for m in batch.column("meta").to_pylist()]
            views = _views(batch.column("body").to_pylist(), metas, words)
            yield pa.record_batch([
                *[batch.column(t) for t in targets], batch.column("id").cast(pa.string()),
                *[pa.array([r.tobytes() for r in v], pa.binary()) for v in views],
            ], [*targets, "id", "one", "two"])

    schema = ", ".join(f"{t} int" for t in targets) + ", id string, one binary, two binary"
    table = sample.mapInArrow(run, schema).toPandas().sort_values("id", kind="stable")
    both = [np.array([np.frombuffer(r, np.float32) for r in table[c]]).reshape(-1, w)
            for c, w in (("one", SHAPES + len(words)), ("two", BUCKETS + 1))]
    models = []
    for target in targets:
        given = table[target].notna().to_numpy()
        y = table[target][given].to_numpy(float)
        models.append(CoTrained.train([v[given] for v in both], y, [v[~given] for v in both]))

    return Scorer(words, models)


def _scored(docs: DataFrame, carry: Column, text: str, meta: tuple[str, ...], model: Scorer) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    slim = docs.select(carry.alias("row"), F.col(text).cast("binary").alias("body"), F.struct(*meta).alias("meta"))
    kind = slim.schema["row"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body"):
            metas = [tuple(m.values()) for m in batch.column("meta").to_pylist()]
            good, toxic = shared.value(batch.column("body").to_pylist(), metas)
            yield pa.record_batch([batch.column("row"), pa.array(good), pa.array(toxic)], ["row", "quality", "toxicity"])

    return slim.mapInArrow(run, f"row {kind}, quality double, toxicity double")


def _accepted(least_quality: float, most_toxicity: float) -> Column:
    return (F.col("quality") >= least_quality) & (F.col("toxicity") <= most_toxicity)


def score_documents(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
    meta: tuple[str, ...] = ("source", "lang", "n_chars"), least_quality: float = 0.5, most_toxicity: float = 0.5,
) -> DataFrame:
    """``key``, probability of good ``quality``, ``toxicity``, and whether the document is ``kept``.

    ``labels`` has ``key``, ``quality`` and ``toxic`` (0, 1 or null) for some
    documents.  Null texts are empty and null metadata is a value of its own.
    Without labels of both kinds for a property, every document gets the
    share seen.  Repeated rows are all returned.
    """
    scored = _scored(docs, F.col(key), text, meta, learn(docs, labels, key, text, meta))
    return scored.select(F.col("row").alias(key), "quality", "toxicity", _accepted(least_quality, most_toxicity).alias("kept"))


def keep_good(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
    meta: tuple[str, ...] = ("source", "lang", "n_chars"), least_quality: float = 0.5, most_toxicity: float = 0.5,
) -> DataFrame:
    """The documents that ``score_documents`` keeps, columns unchanged."""
    scored = _scored(docs, F.struct(*docs.columns), text, meta, learn(docs, labels, key, text, meta))
    return scored.where(_accepted(least_quality, most_toxicity)).select("row.*")
