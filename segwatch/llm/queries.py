"""Ready-made jobs over the corpus tables: each takes (spark, folder) and returns a DataFrame.

The folder holds ``documents``, ``embeddings``, ``pages``, ``benchmark`` and
``labels`` as Parquet.  The tokenizer file lies in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwatch.llm import (
    class_lm,
    cotraining,
    curriculum,
    decontaminate,
    divergence,
    fill_middle,
    histogram_sort,
    multi_index,
    packing,
    pseudonyms,
    simhash,
    token_store,
    warc,
)
from segwatch.llm.stage import table
from segwatch.session import run_dir

TOKENIZER = "byte_bpe_50k.json"
SHARDS = 40
#: Weights of the sources, in turn, over three equally long phases of training; their means are 3, 1 and 2.
SCHEDULES = ((4, 3, 2), (1, 1, 1), (1, 2, 3))


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    found = multi_index.nearest(table(spark, folder, "embeddings"), F.col("id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced, and the number of values replaced."""
    docs = pseudonyms.pseudonymise(table(spark, folder, "documents"), _secret(), count="n_replaced")
    return docs.select("doc_id", "text", "n_replaced")


def _secret() -> str:
    """Key of the surrogates: ``PSEUDONYM_KEY``, which only the data owner should know, or one drawn for this run."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens."""
    return packing.pack(table(spark, folder, "documents"), _tokenizer())


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to coded files and list what the files hold."""
    path = run_dir(spark, "llm/tokens")
    token_store.write_tokens(table(spark, folder, "documents"), path, _tokenizer())
    return token_store.read_tokens(spark, path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in 40 shards of near-equal bytes."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    placed = histogram_sort.shard(table(spark, folder, "documents"), size, SHARDS)
    return placed.select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    path = run_dir(spark, "llm/warc")
    warc.write_pages(table(spark, folder, "pages"), path)
    facts = warc.payload_facts(warc.read_records(spark, path))
    return facts.select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and a digest of the items they come from."""
    found = decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class-based language-model score of every document; a tenth of them is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    scored = class_lm.score_texts(table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), *scored.columns[2:])


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and toxicity of every document, and whether it is kept."""
    return cotraining.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that stand out most in each."""
    return divergence.divergence(table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a curriculum over all sources takes, in order of first use."""
    uses = curriculum.training_order(table(spark, folder, "documents"), SCHEDULES, curriculum.word_count("text"))
    return uses.where("use = 0").select("doc_id", "size", "source_size", "target", "taken", "position")


def middle_filling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and rearranged for filling in its middle, with digests of both texts."""
    made = fill_middle.fill_in_middle(table(spark, folder, "documents"))
    text = fill_middle.restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(text.cast("binary"), 256).alias("restored_sha256"),
    )


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that the quality classifier rejects."""
    return cotraining.keep_good(docs, table(spark, folder, "labels"))


def unique_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate group."""
    return simhash.keep_one(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that hold benchmark passages."""
    return decontaminate.drop_contaminated(docs, table(spark, folder, "benchmark"))


def private_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with personal data replaced and ``n_chars`` brought up to date."""
    replaced = pseudonyms.pseudonymise(docs, _secret())
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else replaced


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of ``docs`` in training sequences."""
    return packing.pack(docs, _tokenizer())
