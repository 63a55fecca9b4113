"""Detect near-duplicate documents using SimHash fingerprints and BK-trees.

Identical fingerprints are deduplicated first, so any number of copies becomes a single node. The distinct fingerprints
are partitioned into pigeonhole buckets, and each shard of a bucket is indexed as a BK-tree. A fingerprint queries only
the trees of its own buckets, because querying every tree would be quadratic in the corpus size.
"""

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)

from fareloom.llm import bk_trees
from fareloom.llm.arrays import to_list_array, flatten_lists, chunk_by_weight
from fareloom.llm.buckets import repartition_for_compute, assign_shards
from fareloom.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_edge_batch,
    assign_component,
)
from fareloom.llm.corpus import stored, select_texts, exclude_documents
from fareloom.llm.expressions import explode_shingles, extract_words
from fareloom.llm.pigeonhole import (
    choose_key_masks,
    explode_bucket_keys,
    to_signed_long,
)
from fareloom.operators.sizes import broadcast_if_small

TARGET_BUCKET_SIZE = 32
NODES_PER_STEP = 2**18
VISITS_PER_STEP = 2**21


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of each text's word shingles, lowercasing ASCII only.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates. Texts without
    words get a fingerprint of zero.
    """
    words = extract_words(translate("text", ascii_uppercase, ascii_lowercase))
    texts = select_texts(docs)
    shingles = explode_shingles(
        texts.select("doc_id", words.alias("words")), shingle_words
    )
    hashes = shingles.select("doc_id", xxhash64("shingle").alias("hash"))
    # Each sum packs the counts for two bit positions into its low and high 32 bits.
    bit_sums = [
        F.sum(shiftright("hash", bit).bitwiseAND(1 << 32 | 1)).alias(f"votes_{bit}")
        for bit in range(32)
    ]
    bit_counts = hashes.groupBy("doc_id").agg(count("*").alias("shingles"), *bit_sums)

    def compute_majority_bit(bit: int) -> Column:
        set_count = shiftright(f"votes_{bit % 32}", bit // 32 * 32).bitwiseAND(
            2**32 - 1
        )
        return (
            when(2 * set_count > col("shingles"), to_signed_long(1 << bit))
            .otherwise(0)
            .cast("long")
        )

    fingerprints = bit_counts.select(
        "doc_id", sum(map(compute_majority_bit, range(64))).alias("fingerprint")
    )
    return (
        texts.select("doc_id")
        .join(fingerprints, "doc_id", "left")
        .fillna({"fingerprint": 0})
    )


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_by_weight(
            batch["ids"].value_lengths().to_numpy(), NODES_PER_STEP
        ):
            nodes, sizes = flatten_lists(batch["nodes"][rows])
            yield batch[rows].append_column(
                "parents",
                to_list_array(
                    bk_trees.build_trees(nodes.view(np.uint64), sizes), sizes
                ),
            )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_sizes = flatten_lists(batch["nodes"])[1]
        all_query_counts = flatten_lists(batch["queries"])[1]
        for rows in chunk_by_weight(all_sizes * all_query_counts, VISITS_PER_STEP):
            ids, nodes, parents, query_ids, queries = (
                flatten_lists(column)[0] for column in batch[rows].columns
            )
            sizes = all_sizes[rows]
            query_counts = all_query_counts[rows]
            tree_indices = np.repeat(np.arange(len(sizes)), query_counts)
            matches = bk_trees.search_trees(
                nodes.view(np.uint64),
                parents,
                sizes,
                queries.view(np.uint64),
                tree_indices,
                radius,
            )
            yield build_edge_batch(
                (query_ids[query_idx], ids[node_idx]) for query_idx, node_idx in matches
            )


def build_shard_trees(
    distinct_fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Build a BK-tree per bucket shard from ``(id, fingerprint)`` rows, one tree per row, skipping singleton buckets."""
    masks = choose_key_masks(radius, distinct_fingerprints.count(), TARGET_BUCKET_SIZE)
    keyed = distinct_fingerprints.select(
        "id", "fingerprint", explode_bucket_keys(col("fingerprint"), masks)
    )
    bucket_members = keyed.select(
        xxhash64("mask", "key").alias("bucket"), "id", "fingerprint"
    )
    shards = (
        repartition_for_compute(
            assign_shards(bucket_members, shard_size), "bucket", "shard"
        )
        .groupBy("bucket", "shard", "shards")
        .agg(collect_list(struct("id", "fingerprint")).alias("members"))
        .where("size(members) > 1 OR shards > 1")
        .selectExpr(
            "bucket",
            "shard",
            "shards",
            "members.id AS ids",
            "members.fingerprint AS nodes",
        )
    )
    return shards.mapInArrow(
        _build_trees, f"{shards.schema.toDDL()}, parents array<int>"
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, radius: int = 3, shard_size: int = 1024
) -> DataFrame:
    """Return edges ``(a, b)`` that connect the ids of all fingerprints within Hamming distance ``radius``.

    Every tree is queried with its own members. In a bucket with multiple shards, trees are also joined to the other
    shards: by broadcast if their stored size is small enough, and by a shuffle otherwise.
    """
    trees = stored(
        build_shard_trees(distinct_fingerprints, radius, shard_size), "trees"
    )
    multi_shard_trees = stored(trees.where("shards > 1"), "crowded_trees")
    query_shards = multi_shard_trees.selectExpr(
        "bucket", "shard AS asker", "ids AS query_ids", "nodes AS queries"
    )
    cross_shard_searches = query_shards.join(
        broadcast_if_small(multi_shard_trees), "bucket"
    ).where("shard < asker")
    same_shard_searches = trees.withColumns(
        {"query_ids": col("ids"), "queries": col("nodes")}
    )
    columns = ["ids", "nodes", "parents", "query_ids", "queries"]
    searches = same_shard_searches.select(columns).union(
        repartition_for_compute(
            cross_shard_searches, "bucket", "shard", "asker"
        ).select(columns)
    )
    return searches.mapInArrow(partial(_search_trees, radius=radius), EDGE_SCHEMA)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Null, empty and blank texts have a fingerprint of zero and are matched like any other text. See `corpus` for input
    requirements.
    """
    fingerprints = stored(compute_fingerprints(docs, shingle_words), "fingerprints")
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")),
        "distinct_fingerprints",
    )
    groups = assign_component(
        distinct_fingerprints,
        connected_components(
            find_near_duplicate_edges(distinct_fingerprints, max_distance)
        ),
        "id",
        "component_id",
    )
    return fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all columns. See `corpus` for input requirements."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    return exclude_documents(docs, groups.where("doc_id != component_id"))
