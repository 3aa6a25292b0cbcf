"""Source divergence against plain counting with unbounded integers; all texts are made up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from segwatch.llm import divergence as D

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, item string, rank int"


def expected(rows: list, most_terms: int = 200) -> set:
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = [w.translate(FOLD) for w in TERM.findall(text or "")]
        held[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    found = set()
    for lang in held:
        kept = [w for w, n in held[lang].items() if n >= 3]
        sources = [s for own, s in counts if own == lang]
        each = {s: [counts[lang, s][w] for w in kept] for s in sources}
        whole = [sum(c) for c in zip(*each.values())]

        def share(n):
            return [1 + 10**9 * (c + 1) // (sum(n) + len(kept)) for c in n]

        p, q = {s: share(n) for s, n in each.items()}, share(whole)
        for s in sources:
            pairs = [(o, sum((a - b) ** 2 // b for a, b in zip(p[s], p[o]))) for o in sources if o != s]
            terms = [(w, (a - b) ** 2 // b) for w, n, a, b in zip(kept, each[s], p[s], q) if n and a > b]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                found |= {(lang, s, part, i, v, n + 1) for n, (i, v) in enumerate(items) if part == "pair" or n < most_terms}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    words = ["été", "Straße", "лето", "海辺", "it's", "a1b"] + [f"{a}{b}" for a in "BCDFGklmnp" for b in ("a", "Eo", "iu", "ou")]
    made = [
        (n, " ".join(rng.choice(words, rng.integers(0, 40))), ["en", "de", None, ""][n % 4], f"s{n % 7 % 3}", None, None)
        for n in range(200)
    ]
    odd = [(900, None, "en", "silent", None, None), (901, "alone", "fr", "x", None, None), (902, "12 34", "fr", None, None, None)]
    return [*made, *odd, (903, "boa " * 5000, "en", "s1", None, None), made[7], made[7]]


def test_equals_plain_counting(spark, rows):
    found = D.divergence(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows)


def test_many_shards_broadcasts_and_counters_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(D, "SHARD_TERMS", 5)
    monkeypatch.setattr(D, "BROADCAST_BYTES", 100)
    found = D.divergence(spark.createDataFrame(rows, SCHEMA), most_terms=3).collect()
    assert {tuple(r) for r in found} == expected(rows, 3)


def test_perfect_hash_is_minimal_and_tells_strangers_apart():
    terms = pa.array([f"t{n}".encode() for n in range(5000)], pa.binary())
    shard = D.Shard.build(terms)
    assert sorted(shard.find(terms, D._hashes(terms)).tolist()) == list(range(5000))
    strangers = pa.array([f"u{n}".encode() for n in range(5000)], pa.binary())
    assert set(shard.find(strangers, D._hashes(strangers)).tolist()) == {-1}


def test_shares_do_not_overflow():
    counts, total = np.array([1, 10**14, 9 * 10**14], np.int64), np.int64(10**15)
    assert D.shares(counts, total).tolist() == [1 + 10**9 * int(c) // 10**15 for c in counts]


def test_empty_table(spark):
    assert D.divergence(spark.createDataFrame([], SCHEMA)).count() == 0
