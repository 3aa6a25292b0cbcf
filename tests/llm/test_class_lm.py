"""The class-based language model against a plain loop over words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from segwatch.llm import class_lm

FREQUENT = 12


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = np.random.default_rng(8)
    made = [" ".join(f"w{int(k)}" for k in rng.exponential(9, 20)) for _ in range(80)]
    return [*made, made[0], None, "", "never seen before w1"]


def _pairs(texts):
    """Each word with the one before it; None is the end of a text."""
    return [pair for t in texts for own in [(t or "").split()] for pair in zip([None, *own], [*own, None])]


def _classes(train):
    """Class of every training word: exchange among the frequent ones, then one move for each other word."""
    number = {w: xxhash.xxh64_intdigest(w) for t in train for w in (t or "").split()}
    number = {w: n - (1 << 64) if n >> 63 else n for w, n in number.items()}
    pairs = _pairs(train)
    seen = Counter(w for _, w in pairs if w)
    frequent = sorted(sorted(seen, key=lambda w: (-seen[w], number[w]))[:FREQUENT], key=number.get)
    place = {w: i for i, w in enumerate(frequent)} | {None: FREQUENT}
    matrix = np.zeros((FREQUENT + 2,) * 2, np.int64)
    for a, b in pairs:
        matrix[place.get(a, FREQUENT + 1), place.get(b, FREQUENT + 1)] += 1
    found = class_lm.exchange(matrix, FREQUENT, class_lm.CLASSES)
    own = {w: int(found[i]) for w, i in place.items()}
    table = Counter((own.get(a, class_lm.OTHER), own.get(b, class_lm.OTHER)) for a, b in pairs)
    leads, follows = Counter(), Counter()
    for (a, b), n in table.items():
        leads[a] += n
        follows[b] += n

    def lift(a, b):
        expected = max(leads[a] * follows[b] / len(pairs), 1e-9)
        return math.log((table[a, b] + expected) / (2 * expected))

    gains = defaultdict(lambda: np.zeros(class_lm.CLASSES))
    for a, b in pairs:
        if b not in own:
            gains[b] += [lift(own.get(a, class_lm.OTHER), c) for c in range(class_lm.CLASSES)]
        if a not in own:
            gains[a] += [lift(c, own.get(b, class_lm.OTHER)) for c in range(class_lm.CLASSES)]
    return own | {w: int(np.argmax(np.round(g, 6))) for w, g in gains.items()}, seen


def test_scores_equal_a_plain_loop(spark, texts):
    train = [t for n, t in enumerate(texts) if n % 5 and n < 83]
    own, seen = _classes(train)
    pairs = _pairs(train)
    seen[None] = len(train)
    table = Counter((own[a], own[b]) for a, b in pairs)
    before, size = Counter(own[a] for a, _ in pairs), Counter(own[b] for _, b in pairs)
    types = Counter(own[w] for w in seen)
    once, twice = (sum(n == k for n in seen.values()) for k in (1, 2))
    discount = min(0.9, once / max(1, once + 2 * twice))

    def step(a, c):
        return (table[a, c] + 5 * size[c] / len(pairs)) / (before[a] + 5)

    def chance(a, b):
        last = own.get(a, class_lm.OTHER)
        if b in seen:
            return step(last, own[b]) * (seen[b] - discount) / size[own[b]]
        return sum(step(last, c) * discount * types[c] / size[c] for c in size)

    for last in [None, *list(seen)[:9], "stranger"]:
        assert sum(chance(last, w) for w in [*seen, "another stranger"]) == pytest.approx(1)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(1)
    learned = (F.col("doc_id") % 5 != 0) & (F.col("doc_id") < 83)
    scored = class_lm.score_texts(rows, learned, most_frequent=FREQUENT).collect()
    assert len(scored) == len(texts)
    for row in scored:
        assert row["score"] == pytest.approx(sum(math.log10(chance(*p)) for p in _pairs([texts[row["doc_id"]]])))


def test_words_spread_over_many_blocks_and_batches_get_one_class(spark, texts):
    rows = spark.createDataFrame([(n, t) for n, t in enumerate(texts * 3)], "doc_id long, text string")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    whole = {r["doc_id"]: r["score"] for r in class_lm.score_texts(rows.repartition(1), F.lit(True)).collect()}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        parted = class_lm.score_texts(rows.repartition(9), F.lit(True)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert {r["doc_id"]: r["score"] for r in parted} == pytest.approx(whole)


def test_no_single_move_improves_the_classes():
    rng = np.random.default_rng(2)
    pairs = rng.poisson(rng.exponential(2, (14, 14)))

    def likelihood(own):
        member = np.eye(own.max() + 1)[own]
        table = member.T @ pairs @ member
        return sum((sign * x * np.log(np.maximum(x, 1))).sum() for sign, x in ((1, table), (-1, table.sum(0)), (-1, table.sum(1))))

    own = class_lm.exchange(pairs, 12, 3, sweeps=50)
    for word in range(12):
        for other in range(3):
            moved = own.copy()
            moved[word] = other
            assert likelihood(moved) <= likelihood(own) + 1e-5
