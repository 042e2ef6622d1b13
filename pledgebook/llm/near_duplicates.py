"""Group near-duplicate documents using an inverted-index join on the coordinates of their MinHash signatures.

1. Documents with identical shingle sets collapse into one node, indexed under each of its coordinate-value pairs.
2. Pairs are ordered globally by posting list length, rarest first. Nodes with enough collisions must share a pair in
   their prefixes (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Most nodes share none and are pruned.
3. The remaining candidates are compared in blocks of bounded size. The probe side looks up the build side's posting
   lists, collisions are counted by prefix and skip merging, and matches above the threshold are verified on full sets.

Probing runs in two rounds to avoid an all-pairs comparison within large groups. In the first, a node probes only the
heads of its posting lists, which connects most of a group in linear time. The second is exhaustive for nodes that
share a posting list but are still in different components, and the smaller component always probes the larger.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.components import find_connected_components
from pledgebook.functions.expressions import alias_expressions
from pledgebook.llm.arrays import matrix_to_list_array
from pledgebook.llm.batches import Columns, map_groups, map_texts, row_key
from pledgebook.llm.lineage import checkpoint_and_free_shuffle
from pledgebook.llm.posting_lists import verify_candidate_pairs, compute_match_threshold
from pledgebook.llm.selection import select_distinct_by_key, exclude_by_key
from pledgebook.llm.shingles import SHINGLE_WORDS, Shingler, compute_minhash_signatures

_BLOCKS_PER_PAGE = 256


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Deduplication settings. Documents match if their shingle sets have a Jaccard similarity of `min_percent` or more.

    `miss_chance` bounds the false negative rate at exactly that similarity; more similar pairs are missed far less
    often. Each task holds about `block_values` shingles and signature values for each of the build and probe sides.
    """

    min_percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    coordinates: int = 128
    miss_chance: float = 1e-7
    block_values: int = 2**20

    @property
    def threshold(self) -> int:
        return compute_match_threshold(
            self.coordinates, self.min_percent / 100, self.miss_chance
        )


def near_duplicate_groups(
    documents: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the group) and `kept` for each input row.

    A null text, or one without words, has no shingles and matches nothing. Duplicate rows get identical results, and
    different texts with the same id are evaluated separately. `component_id` is null only if all ids in the group are.
    Columns other than `doc_id` and `text` are ignored.
    """
    return _assign_groups(documents, settings).selectExpr(
        "doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep exactly one row per group, with the smallest id, plus all rows without words. All columns are preserved."""
    duplicate_keys = checkpoint_and_free_shuffle(
        _assign_groups(documents, settings)
        .filter("n_shingles > 0")
        .groupBy("row_key", *alias_expressions(is_keeper="row_key = keeper.row_key"))
        .count()
        .filter("NOT is_keeper OR count > 1")
    )
    unique_rows = exclude_by_key(documents, duplicate_keys)
    repeated_canonical_keys = duplicate_keys.filter("is_keeper")
    return (
        unique_rows
        if repeated_canonical_keys.isEmpty()
        else unique_rows.union(
            select_distinct_by_key(documents, repeated_canonical_keys)
        )
    )


def _assign_groups(documents: DataFrame, settings: NearDuplicateConfig) -> DataFrame:
    """Return each row's `doc_id`, `row_key` and `n_shingles`, plus the keys of its group's canonical row (`keeper`)."""
    documents = documents.select("doc_id", "text")
    sketches = checkpoint_and_free_shuffle(
        _compute_sketches(documents, settings)
    ).withColumn(
        "keeper", F.expr("struct(doc_id IS NULL AS lacks_id, doc_id, row_key)")
    )
    non_empty_sketches = sketches.filter("n_shingles > 0")
    nodes = checkpoint_and_free_shuffle(
        non_empty_sketches.groupBy("set_key")
        .agg(
            *alias_expressions(
                keeper="min(keeper)",
                n_shingles="max(n_shingles)",
                signature="first(signature)",
            )
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = checkpoint_and_free_shuffle(
        nodes.join(
            _find_components(documents, nodes, settings), "node", "left"
        ).selectExpr("set_key", "keeper", "coalesce(component, node) AS component")
    )
    canonical_rows = checkpoint_and_free_shuffle(
        components.groupBy("component").agg(
            *alias_expressions(group_keeper="min(keeper)")
        )
    )
    columns = ("doc_id", "row_key", "n_shingles")
    return (
        non_empty_sketches.join(
            components.join(canonical_rows, "component").select(
                "set_key", "group_keeper"
            ),
            "set_key",
        )
        .selectExpr(*columns, "group_keeper AS keeper")
        .union(sketches.filter("n_shingles = 0").select(*columns, "keeper"))
    )


def _compute_sketches(documents: DataFrame, settings: NearDuplicateConfig) -> DataFrame:
    shingler = Shingler(settings.shingle_words)

    def sketch_batch(texts: list[str]) -> Columns:
        shingle_sets = shingler.sets(texts)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "set_key": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "signature": matrix_to_list_array(
                compute_minhash_signatures(shingle_sets, settings.coordinates)
            ),
        }

    keyed_documents = documents.select("*", row_key())
    return map_texts(
        keyed_documents,
        sketch_batch,
        "n_shingles long, set_key binary, signature array<long>",
        ["doc_id", "row_key"],
    )


def _find_components(
    documents: DataFrame, nodes: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Return the connected `component` of every candidate `node` that passes the prefix filter."""
    weights = nodes.selectExpr(
        "node", "keeper.row_key", f"n_shingles + {settings.coordinates} AS weight"
    )
    suspects = checkpoint_and_free_shuffle(
        _build_prefixes(nodes, settings.threshold).join(weights, "node")
    ).withColumn("component", F.col("node"))
    (total_weight,) = suspects.selectExpr("sum(weight)").first()
    if total_weight:
        shingle_sets = checkpoint_and_free_shuffle(
            _build_shingle_sets(select_distinct_by_key(documents, suspects), settings)
        )
        num_blocks = math.ceil(total_weight / settings.block_values)
        for plan_probes in (_plan_head_probes, _plan_cross_component_probes):
            edges = checkpoint_and_free_shuffle(
                _find_component_edges(
                    *plan_probes(suspects, num_blocks, settings), shingle_sets, settings
                )
            )
            roots = find_connected_components(edges).withColumnRenamed(
                "node", "component"
            )
            merged = suspects.join(roots, "component", "left")
            suspects = checkpoint_and_free_shuffle(
                merged.withColumn("component", F.coalesce("parent", "component")).drop(
                    "parent"
                )
            )
    return suspects.select("node", "component")


def _build_prefixes(nodes: DataFrame, threshold: int) -> DataFrame:
    """Return each node's `prefix` of shared posting lists, shortest first, with their `pair` and min node (`head`)."""
    postings = nodes.select("node", F.explode("signature").alias("pair"))
    shared_lists = checkpoint_and_free_shuffle(
        postings.groupBy("pair")
        .agg(*alias_expressions(length="count(*)", head="min(node)"))
        .filter("length > 1")
    )
    return (
        postings.join(shared_lists.hint("shuffle_hash"), "pair")
        .groupBy("node")
        .agg(
            *alias_expressions(
                shared="sort_array(collect_list(struct(length, pair, head)))"
            )
        )
        .filter(F.size("shared") >= threshold)
        .selectExpr(
            "node", f"slice(shared, 1, size(shared) - {threshold - 1}) AS prefix"
        )
    )


def _build_shingle_sets(
    documents: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    shingler = Shingler(settings.shingle_words)

    def shingle_batch(texts: list[str]) -> Columns:
        shingle_sets = shingler.sets(texts)
        return {
            "shingles": shingle_sets,
            "signature": matrix_to_list_array(
                compute_minhash_signatures(shingle_sets, settings.coordinates)
            ),
        }

    keyed_documents = documents.select(row_key(), "text")
    return map_texts(
        keyed_documents,
        shingle_batch,
        "shingles array<long>, signature array<long>",
        ["row_key"],
    )


def _plan_head_probes(
    suspects: DataFrame, blocks: int, _: NearDuplicateConfig
) -> tuple[DataFrame, DataFrame]:
    """Assign build and probe rows to blocks so that each node probes the heads of its posting lists."""
    probe_side = suspects.select(
        "*",
        *alias_expressions(
            head="explode(array_remove(array_distinct(prefix.head), node))"
        ),
    )
    build_side = suspects.join(probe_side.selectExpr("head AS node").distinct(), "node")
    return (
        build_side.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks))),
        probe_side.withColumn("block", F.pmod(F.xxhash64("head"), F.lit(blocks))),
    )


def _plan_cross_component_probes(
    suspects: DataFrame, blocks: int, settings: NearDuplicateConfig
) -> tuple[DataFrame, DataFrame]:
    """Assign build and probe rows to blocks so each node probes all members of larger components on its posting lists.

    Build rows whose longest posting lists have the same head (`home`) are co-located, so a probe touches few blocks.
    """
    suspects = suspects.withColumn("home", F.expr("element_at(prefix, -1).head"))
    bucket_counts = suspects.groupBy("home").agg(
        *alias_expressions(rooms=f"ceil(2 * sum(weight) / {settings.block_values})")
    )
    component_sizes = suspects.groupBy("component").agg(
        *alias_expressions(size="sum(weight)")
    )
    build_side = checkpoint_and_free_shuffle(
        suspects.join(checkpoint_and_free_shuffle(bucket_counts), "home")
        .join(checkpoint_and_free_shuffle(component_sizes), "component")
        .select(
            "row_key",
            "component",
            "weight",
            *alias_expressions(
                pairs="prefix.pair",
                rank="struct(size, component)",
                block=f"pmod(xxhash64(home, pmod(xxhash64(node), rooms)), {blocks})",
            ),
        )
    )
    postings = build_side.withColumn("pair", F.explode("pairs")).drop("pairs")
    # Paginate each posting list's block ids so rows stay small even when a list spans very many blocks.
    block_pages = checkpoint_and_free_shuffle(
        postings.groupBy("pair", "block")
        .agg(*alias_expressions(top="max(rank)"))
        .groupBy("pair", *alias_expressions(page=f"block DIV {_BLOCKS_PER_PAGE}"))
        .agg(
            *alias_expressions(
                top="max(top)", entries="collect_list(struct(block, top))"
            )
        )
    )
    lower_rank_postings = postings.join(
        checkpoint_and_free_shuffle(
            block_pages.groupBy("pair").agg(*alias_expressions(top="max(top)"))
        ),
        "pair",
    ).filter("rank < top")
    probe_side = (
        lower_rank_postings.drop("top")
        .join(block_pages, "pair")
        .groupBy("row_key", "component", "weight", "page")
        .agg(
            *alias_expressions(
                blocks="flatten(collect_set(filter(entries, entry -> entry.top > rank).block))"
            )
        )
        .withColumn("block", F.explode(F.array_distinct("blocks")))
    )
    return build_side, probe_side


def _find_component_edges(
    build_side: DataFrame,
    probe_side: DataFrame,
    shingle_sets: DataFrame,
    settings: NearDuplicateConfig,
) -> DataFrame:
    """Return distinct edges from a component (`node`) to a smaller one (`parent`), salting skewed blocks by `shift`."""
    columns = ("block", "row_key", "component")
    probe_side = checkpoint_and_free_shuffle(
        probe_side.select(*columns, "weight").distinct()
    )
    salt_counts = checkpoint_and_free_shuffle(
        probe_side.groupBy("block").agg(
            *alias_expressions(shifts=f"ceil(sum(weight) / {settings.block_values})")
        )
    )
    salted_probe_side = probe_side.join(salt_counts, "block").selectExpr(
        *columns, "pmod(xxhash64(row_key), shifts) AS shift"
    )
    replicated_build_side = build_side.join(salt_counts, "block").selectExpr(
        *columns, "explode(sequence(0, shifts - 1)) AS shift"
    )
    candidates = salted_probe_side.withColumn("is_host", F.lit(False)).union(
        replicated_build_side.withColumn("is_host", F.lit(True))
    )
    threshold = settings.threshold

    def verify_group(group: pa.Table) -> Columns:
        edges = np.array(
            list(verify_candidate_pairs(group, threshold, settings.min_percent)),
            np.int64,
        ).reshape(-1, 2)
        return {"node": edges[:, 0], "parent": edges[:, 1]}

    return map_groups(
        candidates.join(shingle_sets, "row_key"),
        ["block", "shift"],
        verify_group,
        "node long, parent long",
    ).distinct()
