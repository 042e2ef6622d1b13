"""Test top-k vector search against brute-force pairwise scoring."""

from __future__ import annotations

import math
import random

from pledgebook.llm.jobs import nearest_vectors
from pledgebook.llm.vector_search import TOP_MATCHES_SQL, find_top_matches
from tests.compare import connect_duckdb, collect_rows
from tests.llm.corpus_rows import with_conflicting_columns


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(2)
    )


def brute_force_neighbors(queries, candidates):
    def score(left, right):
        dot_product = sum(
            math.floor(1024 * a) * math.floor(1024 * b) for a, b in zip(left, right)
        )
        return max(min(dot_product, 2**63 - 1), -(2**63))

    for query_id, query in queries:
        ranking = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranking[:10], start=1)
        )


def test_handles_sparse_tied_duplicate_overflowing_and_invalid_vectors_across_blocks(
    spark,
):
    rng = random.Random(0)
    valid_rows = [
        (vec_id, rng.choices([0.0, 0.0, 0.5, -0.3001], k=rng.randrange(6)))
        for vec_id in range(120)
    ]
    valid_rows += [
        valid_rows[7],
        valid_rows[10],
        (200, [1e30, -1e9]),
        (201, [1e9, 1e9]),
    ]
    invalid_rows = [
        (300, None),
        (310, [1.0, None]),
        (320, [math.nan]),
        (330, [1.0, -math.inf]),
        (None, [9.0]),
    ]
    vectors_df = create_vectors_df(spark, valid_rows + invalid_rows)
    matches_df = find_top_matches(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, task_components=70
    )
    queries = {vec_id: vector for vec_id, vector in valid_rows if vec_id % 5 == 0}
    assert sorted(collect_rows(matches_df)) == list(
        brute_force_neighbors(queries.items(), valid_rows)
    )


def test_handles_candidates_skewed_by_duplicate_rows_and_ids(spark):
    candidates = (
        [(7, [1.0, 0.0])] * 500
        + [(8, [0.0, i / 64]) for i in range(300)]
        + [(9, [2.0, -1.0])]
    )
    queries = [(0, [1.0, 0.0]), (1, [0.0, 1.0])]
    matches_df = find_top_matches(
        create_vectors_df(spark, queries),
        create_vectors_df(spark, candidates),
        task_components=300,
    )
    assert sorted(collect_rows(matches_df)) == list(
        brute_force_neighbors(queries, candidates)
    )


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df = create_vectors_df(spark, [(0, [-1.0]), (1, [1.0])])
    empty_df = create_vectors_df(spark, [])
    assert sorted(collect_rows(find_top_matches(vectors_df, vectors_df))) == [
        (0, 1, 1, -(1024**2)),
        (1, 1, 0, -(1024**2)),
    ]
    assert (
        collect_rows(find_top_matches(vectors_df, empty_df))
        == collect_rows(find_top_matches(empty_df, vectors_df))
        == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = connect_duckdb(sample_dir).sql(TOP_MATCHES_SQL).fetchall()
    assert (
        sorted(collect_rows(nearest_vectors(spark, sample_dir)))
        == sorted(expected)
        != []
    )
