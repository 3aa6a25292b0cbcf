"""The whole corpus pipeline on a small corpus; all texts, names and addresses are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from segwatch.llm.stage import table

PASSAGE = "which of these seven old harbours was closed by the great storm of the second winter"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = np.random.default_rng(4)
    words = [f"word{n}" for n in range(300)]
    texts = [" ".join(rng.choice(words, 60)) for _ in range(40)]
    texts += [texts[0], f"{texts[1]} {PASSAGE}", f"{texts[2]} write to jane.roe@mail.example today", None, ""]
    rows = [(n, t, "en", "web", len(t or ""), "x") for n, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, shard string")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("a", PASSAGE), ("b", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(n, 1, 0) for n in range(30)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_takes_effect_and_clean_documents_stay(spark, folder):
    docs, kept = table(spark, folder, "documents"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert sorted(docs.columns) == sorted(columns)
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    good, unique, clean, private = kept
    assert set(range(43)) <= set(good)
    assert len({0, 40} & set(unique)) == 1 and set(range(1, 40)) <= set(unique)
    assert set(unique) - set(clean) == {41}
    assert set(private) == set(clean) and "jane.roe" in clean[42] and "jane.roe" not in private[42]
    assert all(private[n] == clean[n] for n in range(1, 40))
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} >= set(range(1, 40))


def test_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        table(spark, folder, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
