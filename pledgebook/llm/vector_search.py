"""Exact top-k inner-product search by term-at-a-time accumulation.

Vectors are quantized to integers and treated as sparse rows whose terms are their non-zero components. Candidates are
partitioned into shards and queries into blocks. Each task processes one shard-block pair and builds an inverted index
of the shard, with one posting list per term. Each query then accumulates its weighted postings into a dense score
array, and a partial sort selects the top k. The per-shard results are merged per query. Nothing is broadcast, so both
inputs may be large.

Blocks are processed sequentially, so the shuffle files hold one copy of the candidates instead of one per block.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgebook.llm.arrays import from_list_array, offsets_to_row_indices, concat_ranges
from pledgebook.llm.batches import Columns, map_groups
from pledgebook.llm.lineage import checkpoint_and_free_shuffle
from pledgebook.skew import salt_expr

_INT64_INFO = np.iinfo(np.int64)
_VECTOR_COLUMNS = ("vec_id", "embedding")

# Brute-force DuckDB reference query for the top matches of every 100th vector.
TOP_MATCHES_SQL = """
WITH components AS (
    SELECT vec_id, unnest(range(len(embedding))) AS term, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.weight * c.weight)::BIGINT AS score
    FROM components q JOIN components c ON q.term = c.term AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    task_components: int = 2**20,
) -> DataFrame:
    """Return the `query_id`, `rank`, `vec_id` and `score` of each query's top `k` candidates, or all if fewer exist.

    Both inputs have `vec_id` and `embedding`; other columns are ignored. Each component x is quantized to
    floor(scale * x), and the score is the exact inner product, clamped to the range of a long. Ties are broken by
    ascending `vec_id`.

    A query never matches its own id. Rows with a null id, a null vector, or a null or non-finite component are
    dropped. Shorter vectors are treated as zero-padded. Duplicate candidates get consecutive ranks, duplicate queries
    are deduplicated, and different queries with the same id share one ranking.

    Each task holds about `task_components` vector components from each input.
    """
    queries, candidates = checkpoint_and_free_shuffle(
        _filter_valid_vectors(queries).distinct()
    ), checkpoint_and_free_shuffle(
        _limit_duplicate_vectors(_filter_valid_vectors(candidates), k)
    )
    num_blocks = _parts(queries, task_components)
    num_shards = _parts(candidates, task_components)
    query_blocks = (
        queries.filter(f"{salt_expr(_VECTOR_COLUMNS, num_blocks)} = {block_id}")
        for block_id in range(num_blocks)
    )
    matches_df = reduce(
        DataFrame.union,
        (
            checkpoint_and_free_shuffle(
                _search_query_block(query_block, candidates, num_shards, k, scale)
            )
            for query_block in query_blocks
        ),
    )
    return _top_k_per_query(matches_df, k)


def _search_query_block(
    query_block: DataFrame, candidates: DataFrame, num_shards: int, k: int, scale: int
) -> DataFrame:
    """Replicate a block of queries to every candidate shard and return the top `k` matches per query."""
    sharded_df = query_block.selectExpr(
        *_VECTOR_COLUMNS,
        "true AS is_query",
        f"explode(sequence(0, {num_shards - 1})) AS shard",
    ).union(
        candidates.selectExpr(
            *_VECTOR_COLUMNS,
            "false AS is_query",
            f"{salt_expr(_VECTOR_COLUMNS, num_shards)} AS shard",
        )
    )
    shard_matches_df = map_groups(
        # Shards are small but CPU-intensive, so set the partition count explicitly instead of relying on data size.
        sharded_df.repartition(2 * num_shards, "shard"),
        ["shard"],
        lambda shard_table: _search_shard(shard_table, k, scale),
        "query_id long, vec_id long, score long",
    )
    return _top_k_per_query(shard_matches_df, k)


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "x IS NOT NULL AND abs(x) < double('Infinity')"
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND forall(embedding, x -> {is_finite})"
    )


def _parts(vectors: DataFrame, task_components: int) -> int:
    (total_components,) = vectors.selectExpr(
        "coalesce(sum(size(embedding) + 1), 1)"
    ).first()
    return math.ceil(total_components / task_components)


def _limit_duplicate_vectors(candidates: DataFrame, k: int) -> DataFrame:
    """Keep at most `k` copies of each row to avoid shard skew. Further copies can never be in the top `k`."""
    counts_df = candidates.groupBy(*_VECTOR_COLUMNS).count()
    return counts_df.selectExpr(
        *_VECTOR_COLUMNS, f"explode(sequence(1, least(count, {k:d})))"
    ).select(*_VECTOR_COLUMNS)


def _search_shard(shard_table: pa.Table, k: int, scale: int) -> Columns:
    is_query = shard_table["is_query"].to_numpy()
    queries = shard_table.filter(is_query)
    candidates = shard_table.filter(~is_query).sort_by("vec_id")
    query_offsets, query_weights = _quantize(queries, scale)
    candidate_offsets, candidate_weights = _quantize(candidates, scale)
    num_terms = max(
        np.diff(candidate_offsets).max(initial=0), np.diff(query_offsets).max(initial=0)
    )
    query_weights, candidate_weights = _cast_overflow_safe(
        query_weights, candidate_weights, num_terms
    )
    postings = _build_inverted_index(candidate_offsets, candidate_weights, num_terms)
    candidate_ids = candidates["vec_id"].to_numpy()

    matches = {"query_id": [], "vec_id": [], "score": []}
    for query_id, query in zip(
        queries["vec_id"].to_pylist(), np.split(query_weights, query_offsets[1:-1])
    ):
        scores = np.zeros(len(candidate_ids), candidate_weights.dtype)
        for term in np.flatnonzero(query):
            posting_rows, posting_weights = postings[term]
            np.add.at(scores, posting_rows, posting_weights * query[term])
        eligible_rows = np.flatnonzero(candidate_ids != query_id)
        scores = (
            scores[eligible_rows]
            .clip(_INT64_INFO.min, _INT64_INFO.max)
            .astype(np.int64)
        )
        top_indices = _top_k_indices(scores, k)
        matches["query_id"] += [query_id] * len(top_indices)
        matches["vec_id"] += candidate_ids[eligible_rows[top_indices]].tolist()
        matches["score"] += scores[top_indices].tolist()
    return matches


def _quantize(vectors: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray]:
    offsets, components = from_list_array(vectors["embedding"])
    with np.errstate(over="ignore"):
        return offsets, np.nan_to_num(np.floor(scale * components.astype(float)))


def _cast_overflow_safe(
    left: np.ndarray, right: np.ndarray, num_terms: int
) -> list[np.ndarray]:
    """Cast both arrays to int64 if no inner product can overflow, or to arbitrary-precision Python ints otherwise."""
    max_abs_score = math.prod(
        int(np.abs(weights).max(initial=1)) for weights in (left, right)
    ) * int(num_terms)
    if max_abs_score <= _INT64_INFO.max:
        return [weights.astype(np.int64) for weights in (left, right)]
    return [
        np.array([int(weight) for weight in weights], object)
        for weights in (left, right)
    ]


def _build_inverted_index(
    offsets: np.ndarray, weights: np.ndarray, num_terms: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return one posting list per term: the rows in which the term is non-zero, and its weights in those rows."""
    term_ids = concat_ranges(0, np.diff(offsets))
    nonzero_indices = np.flatnonzero(weights)
    nonzero_indices = nonzero_indices[
        np.argsort(term_ids[nonzero_indices], kind="stable")
    ]
    split_points = np.searchsorted(term_ids[nonzero_indices], np.arange(1, num_terms))
    return list(
        zip(
            np.split(offsets_to_row_indices(offsets)[nonzero_indices], split_points),
            np.split(weights[nonzero_indices], split_points),
        )
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores in linear time, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]
