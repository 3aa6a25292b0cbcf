"""Pair discovery: cardinality of every pair of dimensions, ids, the kept pairs.

The reference scanned the fact table once per candidate pair.  Here one scan
emits the 45 (pair, value, value) tuples of each row; the distinct step
is a single aggregation with map-side partial aggregation, so the number of
scans does not grow with the number of pairs.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segwatch.session import literal_frame
from segwatch.settings import CARDINALITY_LIMIT, DIMENSIONS

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("pair_idx", T.IntegerType(), False),
        T.StructField("col_1", T.StringType(), False),
        T.StructField("col_2", T.StringType(), False),
    ]
)


def candidate_pairs(dims: tuple[str, ...] = DIMENSIONS) -> list[tuple[str, str]]:
    """Every unordered pair of distinct dimensions, earlier-declared first."""
    return list(combinations(dims, 2))


def pair_table(spark: SparkSession, dims: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """The candidate pairs as a small table ``(pair_idx, col_1, col_2)``."""
    rows = [(i, a, b) for i, (a, b) in enumerate(candidate_pairs(dims))]
    return literal_frame(spark, rows, PAIR_SCHEMA)


def explode_pairs(frame: DataFrame, pairs: list[tuple[int, str, str]], carry: list) -> DataFrame:
    """One row per input row and pair: ``carry``, ``pair_id``, ``val_1``, ``val_2``.

    The row's dimension values are gathered into one array and only the pair
    index is exploded; each value is then picked by position.  The
    expressions stay small whatever the number of pairs, so whole-stage
    code generation keeps the step compiled.
    """
    used: list[str] = []
    for _, a, b in pairs:
        for c in (a, b):
            if c not in used:
                used.append(c)
    values = F.array(*[F.col(c).cast("string") for c in used]).cast("array<string>")
    ids = F.array(*[F.lit(pid).cast("int") for pid, _, _ in pairs]).cast("array<int>")
    first = F.array(*[F.lit(used.index(a) + 1) for _, a, _ in pairs]).cast("array<int>")
    second = F.array(*[F.lit(used.index(b) + 1) for _, _, b in pairs]).cast("array<int>")
    carried = [c if isinstance(c, str) else c for c in carry]
    x = frame.select(*carried, values.alias("_vals"), F.posexplode(ids).alias("_i", "pair_id"))
    names = [c for c in x.columns if c not in ("_vals", "_i", "pair_id")]
    return x.select(
        *names,
        "pair_id",
        F.element_at("_vals", F.element_at(first, F.col("_i") + 1)).alias("val_1"),
        F.element_at("_vals", F.element_at(second, F.col("_i") + 1)).alias("val_2"),
    )


def _combinations(facts: DataFrame, pairs: list[tuple[int, str, str]]) -> DataFrame:
    """Distinct (value, value) combinations per ``pair_idx``, for pairs that have any row."""
    return (
        explode_pairs(facts, pairs, [])
        .distinct()
        .groupBy(F.col("pair_id").alias("pair_idx"))
        .agg(F.count(F.lit(1)).alias("cardinality"))
    )


def pair_cardinality(facts: DataFrame, dims: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Distinct (value, value) combinations of every candidate pair, NULL counting as a value.

    One scan: every row is expanded once per candidate pair and the distinct
    step pre-aggregates map-side, so the number of scans does not grow with
    the number of pairs.  Output ``(col_1, col_2, cardinality, pair_idx)``:
    one row per candidate pair, also when the table is empty (cardinality 0).
    """
    counts = _combinations(facts, [(i, a, b) for i, (a, b) in enumerate(candidate_pairs(dims))])
    return (
        pair_table(facts.sparkSession, dims)
        .join(counts, "pair_idx", "left")
        .select(
            "col_1",
            "col_2",
            F.coalesce(F.col("cardinality"), F.lit(0)).cast("bigint").alias("cardinality"),
            "pair_idx",
        )
    )


def pairs_below(
    facts: DataFrame, limit: int = CARDINALITY_LIMIT, dims: tuple[str, ...] = DIMENSIONS, first_look: DataFrame | None = None
) -> list[tuple[int, str, str]]:
    """``(pair_id, col_1, col_2)`` of the pairs with fewer than ``limit`` combinations, numbered as among all pairs.

    Most pairs reach the limit within a small part of the rows, and then no
    other row can bring them below it.  So with ``first_look``, any part of
    ``facts``, only the pairs still open after it are counted over the whole
    table.  Those left out would have the highest numbers.
    """
    pairs = [(i, a, b) for i, (a, b) in enumerate(candidate_pairs(dims))]
    counts: dict[int, int] = {}
    for rows in (first_look, facts):
        if rows is not None and pairs:
            counts = dict(map(tuple, _combinations(rows, pairs).collect()))  # one row per pair
            pairs = [p for p in pairs if counts.get(p[0], 0) < limit]
    ranked = sorted((counts.get(i, 0), a, b) for i, a, b in pairs)
    return [(n, a, b) for n, (_, a, b) in enumerate(ranked, 1)]


def rank_pairs(cardinality: DataFrame) -> DataFrame:
    """Number the pairs from 1 by ascending cardinality, ties by col_1 then col_2.

    The pair table has one row per candidate pair (45 for ten dimensions),
    so the single-partition window is bounded.
    """
    w = Window.orderBy(F.col("cardinality"), F.col("col_1"), F.col("col_2"))
    return cardinality.select(
        F.row_number().over(w).cast("int").alias("pair_id"), "col_1", "col_2", "cardinality"
    )


def mark_kept(ranked: DataFrame, limit: int = CARDINALITY_LIMIT) -> DataFrame:
    """Add ``kept``: cardinality strictly below the limit."""
    return ranked.withColumn("kept", F.col("cardinality") < F.lit(limit))


def filter_pairs(ranked: DataFrame, limit: int = CARDINALITY_LIMIT) -> DataFrame:
    """The pairs with cardinality strictly below the limit, in id order."""
    return ranked.where(F.col("cardinality") < F.lit(limit)).orderBy("pair_id")


def retained_dimensions(kept: DataFrame, dims: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """One row per dimension: its position, whether a kept pair uses it, and how many do."""
    spark = kept.sparkSession
    dim_table = literal_frame(
        spark,
        [(d, i + 1) for i, d in enumerate(dims)],
        T.StructType([T.StructField("dimension", T.StringType()), T.StructField("position", T.IntegerType())]),
    )
    uses = (
        kept.select(F.explode(F.array("col_1", "col_2")).alias("dimension"))
        .groupBy("dimension")
        .agg(F.count(F.lit(1)).alias("n_kept_pairs"))
    )
    return (
        dim_table.join(uses, "dimension", "left")
        .select(
            "dimension",
            "position",
            (F.coalesce(F.col("n_kept_pairs"), F.lit(0)) > 0).alias("kept"),
            F.coalesce(F.col("n_kept_pairs"), F.lit(0)).cast("bigint").alias("n_kept_pairs"),
        )
    )


def pair_sketches(
    facts: DataFrame, dims: tuple[str, ...] = DIMENSIONS, by: tuple[str, ...] = (), lg_config_k: int = 14
) -> DataFrame:
    """One HyperLogLog sketch per candidate pair (and group of ``by``), in one pass over the rows.

    Each row emits one 64-bit hash per candidate pair; each task folds them
    into one sketch per pair (2^lg_config_k registers), so only small sketches
    are shuffled, whatever the number of rows or the cardinality.  The NULL
    flags enter the hash, so NULL counts as a value of its own and (a, NULL)
    differs from (NULL, a).  At lg_config_k 14 the relative standard error is
    about 0.8%.
    """
    pairs = [(i, a, b) for i, (a, b) in enumerate(candidate_pairs(dims))]
    hashed = explode_pairs(facts, pairs, list(by)).select(
        *by,
        F.col("pair_id").alias("pair_idx"),
        F.xxhash64(F.col("val_1").isNull(), "val_1", F.col("val_2").isNull(), "val_2").alias("h"),
    )
    return hashed.groupBy(*by, "pair_idx").agg(F.hll_sketch_agg("h", lg_config_k).alias("sketch"))


def approx_pair_cardinality(
    facts: DataFrame,
    dims: tuple[str, ...] = DIMENSIONS,
    limit: int = CARDINALITY_LIMIT,
    lg_config_k: int = 14,
) -> DataFrame:
    """Estimate of every pair's cardinality from its sketch."""
    est = pair_sketches(facts, dims, (), lg_config_k).select(
        "pair_idx", F.hll_sketch_estimate("sketch").cast("double").alias("approx_cardinality")
    )
    return (
        pair_table(facts.sparkSession, dims)
        .join(est, "pair_idx", "left")
        .select(
            "col_1",
            "col_2",
            F.coalesce(F.col("approx_cardinality"), F.lit(0.0)).alias("approx_cardinality"),
        )
        .withColumn("kept_estimate", F.col("approx_cardinality") < F.lit(float(limit)))
    )


def growing_cardinality(
    sketches: DataFrame, load: str, dims: tuple[str, ...] = DIMENSIONS, limit: int = CARDINALITY_LIMIT
) -> DataFrame:
    """Estimate of every pair's cardinality after each load, from the stored sketches alone.

    ``sketches`` are those of :func:`pair_sketches` by ``load``.  Each row
    merges the sketches of its load and of all before it; a NULL load is first.
    """
    so_far = Window.partitionBy("pair_idx").orderBy(F.col(load).asc_nulls_first())
    merged = sketches.withColumn("merged", F.hll_union_agg("sketch").over(so_far))
    return merged.join(pair_table(sketches.sparkSession, dims), "pair_idx").select(
        load, "col_1", "col_2", F.hll_sketch_estimate("merged").cast("double").alias("approx_cardinality")
    ).withColumn("kept_estimate", F.col("approx_cardinality") < F.lit(float(limit)))
