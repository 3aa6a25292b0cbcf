"""Curriculum mixing on small made-up tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from segwatch.llm.curriculum import training_order, word_count

SCHEDULES = ((4, 3, 2), (1, 1, 1), (1, 2, 3))
SCHEMA = "doc_id long, text string, source string, size string, position string"


def documents(spark):
    rows = [(n, "w " * (n % 17), "abcde"[min(4, n % 9)], None, None) for n in range(900)]
    rows += [(900, None, None, None, None), (901, "one\ttwo\nthree", None, None, None), (902, "x " * 900, "tiny", None, None)]
    rows += [(5, "w " * 5, "e", None, None)] * 3  # repeated rows
    return spark.createDataFrame(rows, SCHEMA)


def plain_targets(sizes: dict) -> dict:
    """Targets by handing the excess back to the other sources again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in full]
        given = {s: (left - sum(full.values())) * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if given[s] > 2 * sizes[s]]
        if not over:
            return full | given
        full |= {s: 2 * sizes[s] for s in over}


def test_sources_meet_their_targets_and_reruns_agree(spark):
    docs = documents(spark)
    uses = training_order(docs, SCHEDULES, word_count("text")).collect()
    again = training_order(docs.repartition(5), SCHEDULES, word_count("text")).collect()
    assert Counter(uses) == Counter(again)
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    sizes, taken, target = Counter(), Counter(), {}
    for row in uses:
        if row["use"] == 0:
            sizes[source[row["doc_id"]]] += row["size"]
            taken[source[row["doc_id"]]] += row["taken"]
            target[source[row["doc_id"]]] = row["target"]
            assert row["taken"] <= 2 * row["size"]
    assert sum(r["use"] == 0 for r in uses) == docs.count()
    assert sum(r["words"] for r in uses) == sum(taken.values())
    for name, wanted in plain_targets(sizes).items():
        assert target[name] == pytest.approx(wanted) and abs(taken[name] - wanted) <= 1


def test_order_follows_the_schedules(spark):
    rows = [(n, "w " * 10, "abc"[n % 3]) for n in range(3000)]
    uses = training_order(spark.createDataFrame(rows, "doc_id long, text string, source string"), SCHEDULES, word_count("text")).collect()
    placed = [r for r in uses if r["position"] is not None]
    assert placed == sorted(placed, key=lambda r: r["position"])  # partitions are read in order
    words = defaultdict(Counter)
    for row in placed:
        words["abc"[row["doc_id"] % 3]][int(row["position"] * 3)] += row["words"]
    for name, schedule in zip("abc", SCHEDULES):
        total = sum(words[name].values())
        for phase, weight in enumerate(schedule):
            assert words[name][phase] / total == pytest.approx(weight / sum(schedule), abs=0.01)


def test_texts_without_words_and_empty_tables(spark):
    schema = "doc_id long, text string, source string"
    blank = training_order(spark.createDataFrame([(1, None, "a"), (2, "  ", None)], schema), SCHEDULES, word_count("text")).collect()
    assert [(r["taken"], r["target"], r["position"]) for r in blank] == [(0, 0.0, None)] * 2
    assert training_order(spark.createDataFrame([], schema), SCHEDULES, word_count("text")).count() == 0
