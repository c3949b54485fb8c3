"""Tests for exact and approximate vector search against a brute-force reference."""

import math
from itertools import zip_longest

import numpy as np
import pytest

from airtally.llm import approximate_search, exact_search
from airtally.llm.dimension_scan import (
    to_column_blocks,
    pruning_thresholds,
    prune_candidates,
)

EDGE_CASE_VECTORS = [
    (1, [1.0, 2.0, 3.0]),
    (1, [1.0, 2.0, 3.0]),
    (2, [1.0, 2.0, 3.0]),
    (3, [2.0, -1.0]),
    (4, [0.0, 0.0, 0.0]),
    (5, []),
    (6, [-4.0, 1.0, 1.0]),
    (6, [9.0, 9.0, 9.0]),
]
INVALID_VECTORS = [
    (7, None),
    (8, [1.0, None]),
    (9, [math.nan]),
    (10, [-math.inf]),
    (None, [1.0]),
]


def make_vector_df(spark, rows, element_type="double"):
    return spark.createDataFrame(list(rows), f"id long, vector array<{element_type}>")


def brute_force_top_k(ids, scores, query_indices, k=5):
    """Return each query's top-k (query ID, rank, ID, score) rows from a pairwise score matrix."""
    return [
        (ids[query], rank, ids[neighbour], scores[query][neighbour])
        for query in query_indices
        for ranked in [
            sorted(set(range(len(ids))) - {query}, key=lambda i: (-scores[query][i], i))
        ]
        for rank, neighbour in enumerate(ranked[:k], start=1)
    ]


def dot_product(a, b):
    return sum(x * y for x, y in zip_longest(a, b, fillvalue=0))


def skewed_vectors(count, dim):
    """Generate vectors with varying norms: a third are identical and some are near duplicates."""
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(count, dim)) * rng.lognormal(0, 0.3, (count, 1))
    vectors[::3] = vectors[0]
    vectors[1::10] = vectors[1] + rng.normal(0, 0.02, vectors[1::10].shape)
    return vectors


@pytest.mark.parametrize("bits", [1, 6])
def test_exact_search_matches_brute_force_across_shards_and_batches(spark, bits):
    vectors = np.floor(30 * skewed_vectors(900, 24)).astype(int)
    vectors[7] *= 10_000
    df = make_vector_df(spark, enumerate(vectors.tolist()), "long")
    index = exact_search.build_index(df, bits, shard_rows=200)
    actual = exact_search.top_k(index, df.filter("id % 7 = 0"), 5, batch_rows=50)
    expected = brute_force_top_k(
        range(900), (vectors @ vectors.T).tolist(), range(0, 900, 7)
    )
    assert sorted(actual.collect()) == expected


def test_distance_bounds_hold_and_prune_most_exact_reads(spark, tmp_path):
    vectors = skewed_vectors(3000, 32)
    index = exact_search.build_index(make_vector_df(spark, enumerate(vectors.tolist())))
    index.write.parquet(f"{tmp_path}/i")
    va_file = exact_search.ApproximationFile(
        spark.read.parquet(f"{tmp_path}/i").toArrow()
    )
    queries = vectors[2:300:30]
    lower, upper = va_file.distance_bounds(queries)
    assert (lower <= -queries @ vectors.T).all() and (
        -queries @ vectors.T <= upper
    ).all()
    for query, *bounds in zip(queries, lower, upper):
        _, scores = va_file.nearest(-1, query, *bounds, 5)
        assert scores == pytest.approx(np.sort(vectors @ query)[:-6:-1])
    assert va_file.reads < 0.02 * len(queries) * len(vectors)


def test_exact_search_handles_edge_case_rows(spark):
    df = make_vector_df(spark, EDGE_CASE_VECTORS + INVALID_VECTORS).selectExpr(
        "*", "1 AS shard", "1 AS score", "1 AS batch"
    )
    ids, vectors = zip(*dict(EDGE_CASE_VECTORS[:-1]).items())
    expected = brute_force_top_k(
        ids, [[dot_product(a, b) for b in vectors] for a in vectors], range(6), k=9
    )
    assert (
        sorted(exact_search.top_k(exact_search.build_index(df), df, 9).collect())
        == expected
    )


def test_score_overflow_raises(spark):
    df = make_vector_df(spark, [(1, [2**40]), (2, [2**40])], "long")
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        exact_search.top_k(exact_search.build_index(df), df, 1).collect()


def test_dimension_scan_prunes_far_candidates_early_and_keeps_most_near_ones():
    offsets = np.random.default_rng(12).normal(size=(5000, 128))
    candidates = to_column_blocks(
        offsets / np.linalg.norm(offsets, axis=1, keepdims=True)
    )
    origin = to_column_blocks(np.zeros((1, 128)))
    thresholds = pruning_thresholds(128, 0.01)
    boundary_survivors, _ = prune_candidates(
        origin, candidates, np.array([1.0]), thresholds
    )
    first_block_survivors, _ = prune_candidates(
        origin[:1], candidates[:1], np.array([0.3]), thresholds
    )
    assert (
        len(boundary_survivors) > 0.97 * 5000
        and len(first_block_survivors) < 0.01 * 5000
    )


def test_approximate_search_reaches_90_percent_recall_with_exact_scores(spark):
    vectors = skewed_vectors(2400, 70)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = (unit_vectors @ unit_vectors.T).round(12)
    df = make_vector_df(spark, enumerate(vectors.tolist()))
    index = approximate_search.build_index(df, sample_rows=800, shard_rows=300)
    probes = approximate_search.probes_for_recall(index, df.filter("id % 8 = 4"), 5)
    actual = approximate_search.nearest(
        index, df.filter("id % 8 = 0"), 5, probes, batch_rows=100
    )
    actual, expected = actual.collect(), brute_force_top_k(
        range(2400), cosines, range(0, 2400, 8)
    )
    hits = {(row.query_id, row.id) for row in actual} & {
        (row[0], row[2]) for row in expected
    }
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(abs(row.score - cosines[row.query_id, row.id]) < 1e-11 for row in actual)
    assert probes < len(index.layout.centroids)
    page_sizes = [len(page.ids) for page in index.pages.select("ids").collect()]
    assert sum(page_sizes) == 2400 and max(page_sizes) < 400


def test_float32_vectors_are_indexed_as_float32_and_scored_as_float64(spark):
    vectors = skewed_vectors(200, 40).astype(np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    df = make_vector_df(spark, enumerate(vectors.tolist()), "float")
    index = approximate_search.build_index(df)
    actual = approximate_search.nearest(index, df, 5, probes=3).collect()
    assert (
        dict(index.pages.dtypes)["components"] == "array<float>" and len(actual) == 1000
    )
    assert all(
        abs(row.score - unit_vectors[row.query_id] @ unit_vectors[row.id]) < 1e-14
        for row in actual
    )


def test_approximate_search_on_edge_cases_returns_all_candidates_when_fewer_than_k(
    spark,
):
    df = make_vector_df(spark, EDGE_CASE_VECTORS + INVALID_VECTORS).selectExpr(
        "*", "1 AS shard", "1 AS list", "1 AS reach"
    )
    ids, vectors = zip(
        *(
            (vec_id, vector)
            for vec_id, vector in dict(EDGE_CASE_VECTORS[:-1]).items()
            if any(vector)
        )
    )
    cosines = [
        [dot_product(a, b) / math.hypot(*a) / math.hypot(*b) for b in vectors]
        for a in vectors
    ]
    actual = approximate_search.nearest(
        approximate_search.build_index(df), df, 5, probes=1
    )
    assert np.allclose(
        sorted(actual.collect()), brute_force_top_k(ids, cosines, range(4))
    )


@pytest.mark.parametrize(
    "indexed, asked",
    [([], []), ([], EDGE_CASE_VECTORS), (EDGE_CASE_VECTORS, INVALID_VECTORS)],
)
def test_empty_index_or_no_valid_queries_returns_no_rows(spark, indexed, asked):
    vectors_df = make_vector_df(spark, indexed)
    queries_df = make_vector_df(spark, asked)
    assert (
        exact_search.top_k(
            exact_search.build_index(vectors_df), queries_df, 5
        ).collect()
        == []
    )
    index = approximate_search.build_index(vectors_df)
    probes = approximate_search.probes_for_recall(index, queries_df, 5)
    assert approximate_search.nearest(index, queries_df, 5, probes).collect() == []
