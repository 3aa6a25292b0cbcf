"""Rearranged texts against a plain version that works on whole strings; all texts are made up."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from segwatch.llm.fill_middle import ChunkCounts, fill_in_middle, restored

SHARED = " ".join(f"Été {n * n}, 海辺の夏{n}、лето у моря." for n in range(60))
TEXTS = [None, "", "a", "ab", "🙂", "x" * 5000, SHARED, "before " + SHARED, SHARED + " after", "has <S> inside", "<P", "S> and <"] + [
    f"{n} " + SHARED[n:] for n in range(60)
]


def expected(key, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted(d % (n + 1) for d in draws[:2])
    if draws[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_examples_equal_whole_string_cuts_and_can_be_undone(spark):
    rows = [(n, t, 0) for n, t in enumerate(TEXTS)] + [(3, "ab", 0), (None, SHARED, 0)]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, n int"))
    found = made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) and {r["form"] for r in found} == {"plain", "psm", "spm"}
    wanted = sorted((str(k), *map(str, expected(k, t or "")), t or "") for k, t, _ in rows)
    columns = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "back")
    assert sorted(tuple(str(r[c]) for c in columns) for r in found) == wanted


def test_every_character_is_found_across_chunks():
    whole = ChunkCounts().measure(SHARED.encode())
    assert len(whole.parts) > 3
    assert [whole.byte_of(n) for n in range(len(SHARED) + 1)] == [len(SHARED[:n].encode()) for n in range(len(SHARED) + 1)]


def test_shared_chunks_are_counted_once():
    counts = ChunkCounts()
    counts.measure(SHARED.encode())
    before = len(counts.known)
    counts.measure(b"another start " + SHARED.encode())
    assert len(counts.known) <= before + 2


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
