"""Pairwise verification of candidate buckets without loading an oversized bucket into a single task.

A *member* is a row with a ``bucket`` and an ``id``. Buckets are split into *shards* of bounded size. Tasks compare
members within one shard or across two, and emit only the edges needed to connect the matches.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, combinations, islice, product
from math import inf
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from fareloom.llm.arrays import chunk_by_weight
from fareloom.llm.components import (
    EDGE_SCHEMA,
    compose_components,
    connected_components,
    assign_component,
)
from fareloom.llm.corpus import stored
from fareloom.operators.sizes import broadcast_if_small

TEXTS_PER_SHARD = 256
# A text longer than this counts as multiple slots toward a shard's capacity.
BYTES_PER_SLOT = 4096
# Below this many members, it is faster to skip the prefilter.
MIN_PAIRS_TO_PREFILTER = 32
# Miss budget that keeps pair-by-pair comparison cost-effective: one miss per this many characters, plus one per match.
CHARS_PER_MISS = 2**13
# Failure budget for probes: one failure per member, plus this many per match.
PROBES_PER_MATCH = 2
# Remaining pairs are buffered for batch filtering until the pair count or their shards' text size reaches these limits.
POOLED_PAIRS, POOLED_CHARS = 2**17, 2**23


class Verifier(NamedTuple):
    """An exact similarity test: ``prepare`` preprocesses a member dict and ``matches`` compares two of its results.

    ``narrow`` is a batch filter that takes prepared members and index pairs, and drops only pairs that cannot match.
    It may add confirmed matches to the ``proven`` set so that they are not verified again.
    ``screen`` is a cheaper prefilter over all pairs from two slices of members. It has no false negatives.
    ``probe`` is a cheaper form of ``matches`` that may have false negatives. Pairs that fail it go to ``narrow``.
    """

    prepare: Callable[[dict], Any]
    matches: Callable[[Any, Any], bool]
    narrow: Callable[[list, list], Iterable] | None = None
    screen: Callable[[list, slice, slice], np.ndarray] | None = None
    probe: Callable[[Any, Any], bool] | None = None


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy rows, which Spark would otherwise coalesce into a few tasks by size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def assign_shards(
    members: DataFrame,
    capacity: int,
    weight: Column | int = 1,
    keys: Sequence[str] = ("bucket",),
):
    """Split buckets into shards of about ``capacity``, adding the shard count ``shards`` and the member's ``shard``."""
    num_shards = ceil(F.sum(lit(weight)) / capacity).alias("shards")
    oversized_buckets = stored(
        members.groupBy(*keys).agg(num_shards).where("shards > 1"), "crowded"
    )
    with_shard_counts = members.join(
        broadcast_if_small(oversized_buckets), list(keys), "left"
    ).fillna({"shards": 1})
    return with_shard_counts.withColumn("shard", pmod(xxhash64("id"), "shards"))


def deduplicate_candidate_buckets(members: DataFrame) -> DataFrame:
    """Drop single-member buckets and deduplicate buckets with identical members, returning the remaining rows."""
    # Use a sum rather than XOR: duplicate members would cancel out under XOR and make different buckets collide.
    checksum = F.sum(xxhash64("id").cast("decimal(20, 0)")).alias("content")
    bucket_stats = members.groupBy("bucket").agg(count("*").alias("size"), checksum)
    distinct_buckets = (
        bucket_stats.where("size > 1")
        .groupBy("size", "content")
        .agg(F.min("bucket").alias("bucket"))
    )
    return stored(
        members.join(
            broadcast_if_small(stored(distinct_buckets, "buckets")),
            "bucket",
            "left_semi",
        ),
        "collisions",
    )


def drop_nested_buckets(members: DataFrame) -> DataFrame:
    """Drop each bucket whose members all have the same other bucket as their largest. No candidate pair is lost."""
    bucket_sizes = stored(members.groupBy("bucket").count(), "bucket_sizes")
    largest_bucket = (
        F.max(struct("count", "bucket"))
        .over(Window.partitionBy("id"))["bucket"]
        .alias("largest")
    )
    with_largest = members.join(broadcast_if_small(bucket_sizes), "bucket").select(
        "bucket", largest_bucket
    )
    largest_bounds = with_largest.groupBy("bucket").agg(
        F.min("largest").alias("first"), F.max("largest").alias("last")
    )
    nested_buckets = stored(
        largest_bounds.where("first = last AND first != bucket").select("bucket"),
        "nested",
    )
    return members.join(broadcast_if_small(nested_buckets), "bucket", "left_anti")


def _pairs_to_compare(
    prepared: list, groups: list[int], split: int, verifier: Verifier
) -> Iterator[tuple[int, int]]:
    """Return candidate index pairs across ``split``, or within the left side if the right side is empty."""
    left = range(split)
    right = range(split, len(prepared))
    if not verifier.screen or len(prepared) < MIN_PAIRS_TO_PREFILTER:
        return product(left, right) if right else combinations(left, 2)
    left_slice = slice(0, split)
    right_slice = slice(split if right else 0, None)
    group_ids = np.array(groups)
    is_candidate = verifier.screen(prepared, left_slice, right_slice) & (
        group_ids[left_slice, None] != group_ids[right_slice]
    )
    rows, columns = np.divmod(
        np.flatnonzero(is_candidate if right else np.triu(is_candidate)),
        is_candidate.shape[1],
    )
    return zip(rows.tolist(), (columns + right_slice.start).tolist())


class _ShardComparison:
    """Comparison state for one or two shards: their members, the current groups and the pending ``pairs``."""

    def __init__(self, left: list[dict], right: list[dict] | None, verifier: Verifier):
        members = left + (right or [])
        self.chars = sum(len(member["text"]) for member in members)
        self._matches = verifier.matches
        self.prepared = [verifier.prepare(member) for member in members]
        self.groups = [member["group"] for member in members]
        self.pairs = _pairs_to_compare(self.prepared, self.groups, len(left), verifier)

    def link(self, i: int, j: int, proven: bool = False) -> tuple[int, int] | None:
        """Merge two members' groups if they match and return both group ids. Skip members in the same group."""
        low, high = sorted((self.groups[i], self.groups[j]))
        if low == high or not (
            proven or self._matches(self.prepared[i], self.prepared[j])
        ):
            return None
        self.groups[:] = [low if group == high else group for group in self.groups]
        return low, high

    def links(self, miss_budget: float) -> Iterator[tuple[int, int]]:
        """Compare pairs one by one and yield edges until misses outnumber matches by ``miss_budget``."""
        groups = self.groups
        unconnected_pairs = ((i, j) for i, j in self.pairs if groups[i] != groups[j])
        while miss_budget and (pair := next(unconnected_pairs, None)):
            if edge := self.link(*pair):
                yield edge
            miss_budget += 1 if edge else -1

    def plain_links(
        self, probe: Callable[[Any, Any], bool]
    ) -> Iterator[tuple[int, int]]:
        """Yield edges for pairs that pass ``probe`` until the miss budget runs out. Failed pairs stay pending."""
        groups = self.groups
        prepared = self.prepared
        failed_pairs = []
        miss_budget = len(self.groups)
        for i, j in self.pairs:
            if groups[i] == groups[j]:
                continue
            if probe(prepared[i], prepared[j]):
                yield self.link(i, j, proven=True)
                miss_budget += PROBES_PER_MATCH
            else:
                failed_pairs.append((i, j))
                if len(failed_pairs) >= miss_budget:
                    break
        self.pairs = chain(failed_pairs, self.pairs)


class _PendingPairPool:
    """Buffer of pending pairs from many comparisons. A single shard rarely has enough to make batching worthwhile."""

    def __init__(self):
        self.prepared = []
        self.owners = []
        self.pairs = []
        self.chars = 0

    def add(self, comparison: _ShardComparison) -> None:
        """Move a comparison's pending pairs into the pool."""
        offset = len(self.prepared)
        groups = comparison.groups
        if pairs := [
            (offset + i, offset + j)
            for i, j in comparison.pairs
            if groups[i] != groups[j]
        ]:
            self.pairs += pairs
            self.prepared += comparison.prepared
            self.owners += [(comparison, offset)] * len(groups)
            self.chars += comparison.chars

    def links(self, verifier: Verifier) -> Iterator[tuple[int, int]]:
        """Filter all pairs in one batch with ``verifier.narrow``, then verify the remaining pairs and yield edges."""
        proven = set()
        for i, j in (
            verifier.narrow(self.prepared, self.pairs, proven=proven)
            if self.pairs
            else ()
        ):
            comparison, offset = self.owners[i]
            if edge := comparison.link(i - offset, j - offset, (i, j) in proven):
                yield edge


def _find_shard_edges(
    shard_pairs: Iterable[tuple[list, list | None]], verifier: Verifier
) -> Iterator[tuple[int, int]]:
    """Yield edges between the groups of matching members, within one shard or across two."""
    pool = _PendingPairPool()
    for left, right in shard_pairs:
        comparison = _ShardComparison(left, right, verifier)
        if verifier.narrow and verifier.probe:
            yield from comparison.plain_links(verifier.probe)
        else:
            yield from comparison.links(
                comparison.chars // CHARS_PER_MISS if verifier.narrow else inf
            )
        pool.add(comparison)
        if len(pool.pairs) >= POOLED_PAIRS or pool.chars >= POOLED_CHARS:
            yield from pool.links(verifier)
            pool = _PendingPairPool()
    yield from pool.links(verifier)


def _shards_to_dicts(shards: pa.ListArray) -> Iterator[list[dict]]:
    """Yield each shard's members as dicts. Converting whole columns is much faster than converting value by value."""
    sizes = shards.value_lengths().fill_null(0).to_numpy()
    for chunk in chunk_by_weight(sizes, 16 * TEXTS_PER_SHARD):
        members = shards[chunk].flatten()
        field_names, columns = members.type.names, (
            column.to_pylist() for column in members.flatten()
        )
        rows = (dict(zip(field_names, values)) for values in zip(*columns))
        yield from (list(islice(rows, size)) for size in sizes[chunk].tolist())


def _verify_shard_pairs(shard_pairs: DataFrame, verifier: Verifier) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = zip(
                _shards_to_dicts(batch["members"]), _shards_to_dicts(batch["others"])
            )
            edges = [
                {"a": low, "b": high}
                for low, high in _find_shard_edges(shards, verifier)
            ]
            yield pa.RecordBatch.from_pylist(
                edges, pa.schema({"a": pa.int64(), "b": pa.int64()})
            )

    return shard_pairs.select("members", "others").mapInArrow(
        verify_batches, EDGE_SCHEMA
    )


def _collect_shards(members: DataFrame, keys: list[str], capacity: int) -> DataFrame:
    """Return one row per shard, with its ``members`` collected into an array."""
    slots = greatest(octet_length("text") / BYTES_PER_SLOT, lit(1))
    member_struct = struct(*(name for name in members.columns if name not in keys))
    repartitioned = repartition_for_compute(
        assign_shards(members, capacity, slots, keys), *keys, "shard"
    )
    return repartitioned.groupBy(*keys, "shard", "shards").agg(
        collect_list(member_struct).alias("members")
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that still have multiple groups, with ``core`` flagging the largest group."""
    group_sizes = members.groupBy("bucket", "group").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        max_by("group", "count").alias("largest"), count("*").alias("groups")
    )
    unresolved = members.join(
        stored(bucket_stats.where("groups > 1").drop("groups"), "cores"), "bucket"
    )
    return stored(
        unresolved.withColumn("core", col("group") == col("largest")).drop("largest"),
        "undecided",
    )


def find_verified_components(
    members: DataFrame, verifier: Verifier, capacity: int = TEXTS_PER_SHARD
) -> DataFrame:
    """Return the `connected_components` of ids that share a bucket and pass the verifier. Requires a ``text`` column.

    The first pass verifies each shard independently, which resolves all single-shard buckets and merges most of a large
    near-duplicate cluster into one group. The second pass compares the members outside an oversized bucket's largest
    group with the whole bucket, shard by shard. No match is lost, and the largest group is never compared with itself.
    """
    members = stored(members, "members").withColumn("group", col("id"))
    shards = _collect_shards(members, ["bucket"], capacity)
    unpaired_shards = shards.withColumn(
        "others", lit(None).cast(shards.schema["members"].dataType)
    )
    components = connected_components(_verify_shard_pairs(unpaired_shards, verifier))

    multi_shard_members = shards.where("shards > 1").select("bucket", inline("members"))
    unresolved = _filter_unresolved_buckets(
        assign_component(multi_shard_members, components, "id", "group")
    )
    if unresolved.isEmpty():
        return components
    shards = stored(_collect_shards(unresolved, ["bucket", "core"], capacity), "shards")
    right_shards = shards.select(
        "bucket", "core", col("shard").alias("other"), col("members").alias("others")
    )
    shard_pairs = (
        shards.where("NOT core")
        .drop("core")
        .join(right_shards, "bucket")
        .where("core OR other <= shard")
    )
    shard_pairs = shard_pairs.withColumn(
        "others", when(expr("core OR other != shard"), col("others"))
    )
    second_pass_edges = _verify_shard_pairs(
        repartition_for_compute(shard_pairs, "bucket", "shard", "other"), verifier
    )
    return compose_components(components, connected_components(second_pass_edges))
