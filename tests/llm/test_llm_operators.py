"""The operators on small tables against brute force, exact round trips and held-out data.

All texts, names, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segwatch.llm import (
    class_lm,
    cotraining,
    decontaminate,
    histogram_sort,
    multi_index,
    packing,
    pseudonyms,
    range_coder,
    simhash,
    token_store,
    warc,
)
from segwatch.llm.tokens import WordEncoder
from segwatch.session import run_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    "The quick brown fox jumps over the lazy dog near the old river bank.", None, "", "   ", "one", "a  b\n\n c",
    "The quick brown fox jumps over the lazy dog near the old river bank.", "été où ça, it's <|endoftext|>", "word " * 3000,
]
SCHEMA = "doc_id long, text string, shard string, row string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(n, t, "x", None) for n, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_bit_planes_find_the_same_components_as_brute_force():
    rng = np.random.default_rng(3)
    marks = {int(x) for x in rng.integers(0, 2**63, 30)}
    marks |= {m ^ (1 << int(a)) ^ (1 << int(b)) for m in list(marks)[:9] for a, b in rng.integers(0, 64, (20, 2))}
    marks = np.array(sorted(marks), np.uint64)

    def groups(links):
        own = {int(m): int(m) for m in marks}
        for a, b in links:
            old, new = own[int(a)], own[int(b)]
            own = {k: new if v == old else v for k, v in own.items()}
        return {frozenset(k for k in own if own[k] == v) for v in own.values()}

    wanted = [(a, b) for a in marks for b in marks if (int(a) ^ int(b)).bit_count() <= 3]
    assert groups(simhash.forest(marks, marks, 3)) == groups(wanted)


def test_near_duplicates_and_odd_texts(docs, none):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert rows[6]["component_id"] == 0 and rows[1]["fingerprint"] == "0" * 16
    assert {rows[n]["component_id"] for n in (1, 2, 3)} == {1} and rows[4]["component_id"] == 4
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {0, 1, 4, 5, 7, 8}
    assert simhash.near_duplicates(none).count() == 0


def test_encoder_equals_the_tokenizer():
    ids, sizes = WordEncoder(TOKENIZER).encode(pa.array(TEXTS))
    plain = Tokenizer.from_file(TOKENIZER)
    wanted = [x.ids for x in plain.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]
    assert sizes.tolist() == [len(x) for x in wanted] and ids.tolist() == [i for x in wanted for i in x]


def test_a_word_is_encoded_once_whatever_mark_follows_it():
    encoder = WordEncoder(TOKENIZER)
    encoder.encode(pa.array(["a river, the river. One river; no river!", "old river: what river?"]))
    assert sum("river" in str(word) for word in encoder.known) == 1


def test_encoder_equals_the_tokenizer_on_random_texts_and_when_its_table_is_full():
    rng, plain = np.random.default_rng(8), Tokenizer.from_file(TOKENIZER)
    signs = np.array([*"aabesStTé世7,,..!?;:'\"-\n\t", *" " * 6])
    encoder = WordEncoder(TOKENIZER, most_words=600)
    for size in (0, 1, 40, 200, 200, 3):
        texts = ["".join(rng.choice(signs, n)) for n in rng.integers(0, 60, size)]
        texts += [" ".join(t.split()) for t in texts]
        ids, sizes = encoder.encode(pa.array(texts, pa.string()))
        wanted = [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]
        assert sizes.tolist() == [len(x) for x in wanted] and ids.tolist() == [i for x in wanted for i in x]


@pytest.mark.parametrize("ids", [[], [7], [0] * 5000, list(range(300)) * 20, [range_coder.MOST_ID, 0] * 9])
def test_range_coder_round_trip(ids):
    coded = range_coder.encode(np.array(ids, np.uint32))
    assert range_coder.decode(coded).tolist() == ids


def test_random_ids_survive_coding():
    rng = np.random.default_rng(4)
    for most in (2, 50, 50_000, range_coder.MOST_ID):
        ids = np.minimum(rng.geometric(20 / most if most > 20 else 0.9, 40_000), most).astype(np.uint32)
        assert (range_coder.decode(range_coder.encode(ids)) == ids).all()


def test_repeats_make_coded_ids_smaller_than_their_frequencies_allow():
    rng = np.random.default_rng(6)
    words = [rng.integers(0, 3000, n) for n in rng.integers(1, 5, 2000)]
    ids = np.concatenate([words[n % 2000] for n in rng.zipf(1.3, 100_000)])
    shares = np.bincount(ids) / len(ids)
    shares = shares[shares > 0]
    assert 8 * len(range_coder.encode(ids)) < -(shares * np.log2(shares)).sum() * len(ids)


@pytest.mark.parametrize("place", [60, -9])
def test_damaged_token_block_is_refused(place):
    coded = bytearray(range_coder.encode(np.arange(500, dtype=np.uint32)))
    coded[place] ^= 255
    with pytest.raises(ValueError):
        range_coder.decode(bytes(coded))


def test_token_files_and_packing(spark, docs, none):
    sizes = [len(x) for x in _ids()]
    path = run_dir(spark, "test_tokens")
    token_store.write_tokens(docs, path, TOKENIZER)
    rows = sorted(token_store.read_tokens(spark, path, with_ids=True).collect(), key=lambda r: r["doc_id"])
    assert [r["ids"] for r in rows] == [[*x, 2] for x in _ids()]
    assert [r["start"] for r in rows] == [sum(sizes[:n]) + n for n in range(len(sizes))]
    pieces = packing.pack(docs, TOKENIZER, length=512).toPandas().sort_values(["sequence_id", "offset"])
    for _, own in pieces.groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 512
    assert pieces["length"].sum() == sum(sizes) + len(sizes)
    assert pieces["sequence_id"].nunique() == math.ceil(pieces["length"].sum() / 512)
    assert packing.pack(none, TOKENIZER).count() == 0


def _ids():
    plain = Tokenizer.from_file(TOKENIZER)
    return [x.ids for x in plain.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_shards_have_near_equal_bytes(spark, none):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    size = F.octet_length("text").cast("long") + 16
    placed = histogram_sort.shard(rows, size, 7).withColumn("size", size).toPandas()
    sums = placed.groupby("shard")["size"].sum()
    assert len(sums) == 7 and sums.max() - sums.min() <= 2 * placed["size"].max()
    for _, own in placed.groupby("shard"):
        assert own.sort_values("doc_id")["slot"].tolist() == list(range(len(own)))
    assert histogram_sort.shard(none, size, 7).count() == 0


def test_archives_survive_records_inside_pages(spark):
    fake = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nhi\r\n\r\nWARC/1.1\r\n\r\n"
    pages = [(1, "http://a.example", fake), (2, None, None), (3, "http://b.example", fake), (4, "u", "é"), (5, "u", "")]
    path = run_dir(spark, "test_warc")
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {int(r["id"]): r for r in warc.payload_facts(warc.read_records(spark, path)).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert found[page]["payload_bytes"] == len(payload)
        assert found[page]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {n: r["refers_to"] for n, r in found.items()} == {1: None, 2: None, 3: "1", 4: None, 5: "2"}


def test_contamination_equals_brute_force(spark, docs, none):
    items = [(1, "brown FOX, jumps"), (2, "one two three four five six seven eight nine ten eleven"), (3, None), (None, "dog")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    more = docs.unionByName(
        spark.createDataFrame([(99, "zero two three four five six seven eight nine ten eleven one", None, None)], SCHEMA)
    )
    rows = {r["doc_id"]: r for r in decontaminate.contamination(more, bench).collect()}
    assert (rows[0]["n_words"], rows[0]["n_hit"], rows[0]["items"]) == (14, 4, ["1"])
    assert (rows[99]["n_hit"], rows[99]["items"]) == (10, ["2"]) and rows[1]["n_words"] == rows[4]["n_hit"] == 0
    assert decontaminate.drop_contaminated(more, bench).count() == len(TEXTS) - 2
    assert decontaminate.contamination(none, bench).count() == 0


def test_scores_equal_counts_and_beat_the_base(spark, none):
    texts = [("a b " * 9 + "c d " * 9) if n % 2 else ("c d " * 5 + f"w{n}") for n in range(60)] + [None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scored = class_lm.score_texts(rows, F.col("doc_id") % 10 != 0).collect()
    words = [[*re.findall(r"\S+", t or ""), None] for t in texts]
    seen = Counter(w for n, own in enumerate(words) if n % 10 for w in own)
    total, kinds = sum(seen.values()), len(seen)
    for row in scored:
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words[row["doc_id"]])
        assert row["base_score"] == pytest.approx(base) and row["train_tokens"] == total
    held = [r for r in scored if not r["trained"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert class_lm.score_texts(none, F.lit(True)).count() == 0


def test_metadata_is_read_whole():
    long = "https://a.example/" + "x" * 100
    assert (cotraining.meta_view((long + "1",)) != cotraining.meta_view((long + "2",))).any()


def test_surrogates_keep_identity_and_format(spark, none):
    texts = ["Mr John Smith and Mrs Smith: +1 (017) 555-7713, +1-017-555-7713", "4111 1111 1111 1111, bob@mail.com", None, "", "in 2024"]
    rows = spark.createDataFrame([(n, t, n) for n, t in enumerate(texts)], "doc_id long, text string, body long")
    new = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymise(rows, "secret").collect()}
    first = re.fullmatch(r"Mr (\w+) (\w+) and Mrs (\w+): \+(\d) \((\d{3})\) (\d{3})-(\d{4}), \+(\d)-(\d{3})-(\d{3})-(\d{4})", new[0])
    parts = first.groups()
    assert parts[1] == parts[2] != "Smith" and parts[3:7] == parts[7:] and parts[0] in pseudonyms.GIVEN["male", "latin"]
    digits = [int(c) for c in re.sub(r"\D", "", new[1].split(",")[0])][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0 and "bob" not in new[1]
    assert [new[n] for n in (2, 3, 4)] == texts[2:]
    assert pseudonyms.pseudonymise(none, "secret").count() == 0


def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(800, 16))
    rows = [(n, p.tolist()) for n, p in enumerate(points)] + [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16)]
    found = multi_index.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 20 == 0)
    own = found.toPandas().groupby("query_id")["id"].apply(set)
    assert len(own) == 40
    hits = 0
    for query, ids in own.items():
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(ids & set(np.argsort(-scores)[:20].tolist()))
    assert hits / 800 >= 0.9


def test_cells_are_visited_in_order_of_summed_distance():
    rng = np.random.default_rng(7)
    first, second, filled = rng.random(9), rng.random(7), rng.integers(0, 5, (9, 7))
    order = np.argsort((first[:, None] + second).ravel())
    for least in (1, 30, int(filled.sum())):
        wanted = np.zeros(63, bool)
        wanted[order[: np.searchsorted(np.cumsum(filled.ravel()[order]), least) + 1]] = True
        assert (multi_index.visit(first, second, filled, least).ravel() == wanted).all()


def test_nearest_ranks_repeated_vectors_by_id_and_takes_empty_tables(spark):
    schema = "vec_id long, embedding array<double>, id string, one int"
    rows = [(n, [1.0, 0.0, float(n % 2), 0.0], None, 5) for n in range(12)]
    found = multi_index.nearest(spark.createDataFrame(rows, schema), F.col("id") == 0, neighbours=8).orderBy("rank").collect()
    assert [r["id"] for r in found] == [1, 2, 3, 4, 5, 6, 7, 8] and {r["score"] for r in found} == {1.0}
    assert multi_index.nearest(spark.createDataFrame([], schema), F.col("id") == 0).count() == 0


def test_classifier_learns_both_properties(spark):
    rng = np.random.default_rng(2)
    plain = "river stone cloud garden window paper silver morning".split()
    rows, labels = [], []
    for n in range(600):
        words = rng.choice(plain, 30).tolist()
        toxic, good = n % 5 == 0, n % 7 != 0
        text = " ".join([*words, "vile"] if toxic else words)
        rows.append((n, text if good else text.upper().replace(" ", "!! "), f"s{n % 3}", "en", None))
        labels.append((n, int(good), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    given = spark.createDataFrame(labels[:300], "doc_id long, quality int, toxic int")
    scored = {r["doc_id"]: r for r in cotraining.score_documents(docs, given).collect()}
    right = [scored[n]["kept"] == bool(good and not toxic) for n, good, toxic in labels[300:]]
    assert np.mean(right) > 0.95
    assert cotraining.score_documents(docs, given.limit(0)).count() == 600
