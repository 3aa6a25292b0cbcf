"""Turns raw documents into packed training sequences, one stored stage after another.

Run it with ``spark-submit corpus_pipeline.py <folder> <output>``; the folder
holds ``documents``, ``labels`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from segwatch.llm import queries
from segwatch.llm.stage import store, table

STAGES = [
    ("quality classifier", queries.good_documents),
    ("near duplicates", queries.unique_documents),
    ("benchmark decontamination", queries.clean_documents),
    ("personal data", queries.private_documents),
    ("packing", queries.packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each works on all that the one before it kept."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
