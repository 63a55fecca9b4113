"""Tests for the executor-side algorithms, checked against brute force, and for the shared graph operators."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareloom.llm import (
    arrays,
    bk_trees,
    buckets,
    components,
    edit_distance,
    folding,
    pigeonhole,
    radix_sort,
    spans,
)
from fareloom.llm.fuzzy_lines import majority_bits
from tests.llm.prose import (
    Writer,
    cluster_brute_force,
    levenshtein,
    find_connected_components,
)

no_deadline = settings(deadline=None)


@no_deadline
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_sliding_windows(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    numbers = np.array(values, np.uint64)
    assert arrays.sliding_window_min(numbers, width).tolist() == [
        min(window) for window in windows
    ]
    hashes = arrays.hash_windows(arrays.mix64(numbers + np.uint64(1)), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@no_deadline
@given(st.text(st.characters(codec="utf-8"), max_size=60))
def test_word_offsets_and_hashes_match_normalized_words(text):
    word_spans = folding.find_words(folding.to_code_points(text))
    words = [
        word
        for start, end in zip(word_spans.starts, word_spans.ends)
        for word in folding.normalize_words(text[start:end])
    ]
    assert words == folding.normalize_words(text)
    assert (
        len(set(zip(words, word_spans.hashes.tolist())))
        == len(set(words))
        == len(set(word_spans.hashes.tolist()))
    )


@settings(deadline=None, max_examples=600)
@given(st.text("abé", max_size=14), st.text("abé", max_size=14))
def test_edit_distance_is_exact_at_threshold(left, right):
    distance = levenshtein(left, right)
    assert edit_distance.is_within_edit_distance(left, right, distance)
    assert not edit_distance.is_within_edit_distance(left, right, distance - 1)


def test_edit_distance_of_long_lines_is_exact_at_threshold():
    writer = Writer(0)
    for edits in range(20):
        line = writer.words(30)
        distance = levenshtein(line, edited_line := writer.edited(line, edits))
        results = [
            edit_distance.is_within_edit_distance(line, edited_line, threshold)
            for threshold in (distance - 1, distance, 3 * distance)
        ]
        assert results == [False, True, True]


@no_deadline
@given(st.text("ab\0", min_size=20, max_size=80), st.integers(1, 20))
def test_radix_sort_orders_suffixes_only_up_to_depth(text, depth):
    data = text.encode()
    starts = np.arange(len(text) - depth + 1)
    positions, is_group_start = radix_sort.sort_suffixes(
        data, starts, starts == 0, depth
    )
    assert positions.tolist() == sorted(
        starts.tolist(), key=lambda start: data[start : start + depth]
    )
    windows = [data[start : start + depth] for start in positions]
    assert is_group_start.tolist() == [
        window != previous for window, previous in zip(windows, [None, *windows])
    ]


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 10)), max_size=6))
def test_find_gaps_returns_maximal_uncovered_spans(starts_and_lengths):
    covered = [(start, start + length) for start, length in starts_and_lengths]
    gaps = spans.find_gaps(covered, 30)
    assert [position for span in gaps for position in range(*span)] == [
        position
        for position in range(30)
        if not any(start <= position < end for start, end in covered)
    ]
    assert all(previous[1] < current[0] for previous, current in zip(gaps, gaps[1:]))


def test_majority_bits_handles_groups_of_any_size():
    counts = np.array([1, 2, 255, 256, 1000])
    hashes = np.random.default_rng(0).integers(
        0, 2**64, counts.sum(), np.uint64
    ) | np.uint64(5)
    groups = [group.tolist() for group in np.split(hashes, np.cumsum(counts)[:-1])]
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in group) > len(group)
        )
        for group in groups
    ]
    assert majority_bits(hashes, counts).tolist() == expected


@pytest.mark.parametrize("fingerprints", [1, 10**7, 10**11])
def test_any_three_bit_flips_leave_at_least_one_key_unchanged(fingerprints):
    masks = pigeonhole.choose_key_masks(3, fingerprints, 32)
    assert fingerprints / 2 ** min(mask.bit_count() for mask in masks) <= 128
    for bits in combinations(range(64), 3):
        flipped = sum(1 << bit for bit in bits)
        assert any(not mask & flipped for mask in masks)


def test_bk_trees_find_all_matches_and_key_children_by_distance():
    sizes = np.array([1, 300, 2, 120])
    nodes = np.random.default_rng(1).integers(0, 2**14, sizes.sum(), np.uint64)
    tree_ids = np.repeat(np.arange(len(sizes)), sizes)
    parents = bk_trees.build_trees(nodes, sizes)
    global_parents = arrays.lengths_to_offsets(sizes)[tree_ids] + parents
    edge_counts = Counter(
        (global_parents[n], np.bitwise_count(nodes[n] ^ nodes[global_parents[n]]))
        for n in np.flatnonzero(parents >= 0)
    )
    assert max(edge_counts.values()) == 1 and (parents < 0).sum() == len(sizes)
    matches = [
        pair
        for level in bk_trees.search_trees(nodes, parents, sizes, nodes, tree_ids, 3)
        for pair in zip(*level)
    ]
    is_match = (np.bitwise_count(nodes[:, None] ^ nodes) <= 3) & (
        tree_ids[:, None] == tree_ids
    )
    assert sorted(matches) == sorted(zip(*is_match.nonzero()))


def test_connected_components_of_path_star_and_random_graphs_across_many_tasks(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(150)] + [
        (2000, leaf) for leaf in range(1000, 1100)
    ]
    edges += [(rng.randrange(-200, -1), rng.randrange(-200, -1)) for _ in range(120)]
    actual = components.connected_components(
        spark.createDataFrame(edges, components.EDGE_SCHEMA), bytes_per_task=1500
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_oversized_bucket_is_sharded_without_losing_matches(spark):
    values = [*range(40), *range(100, 130, 2), 200, 203, 300, 301]
    random.Random(3).shuffle(values)
    rows = [(7, member_id, str(value)) for member_id, value in enumerate(values)]
    members = spark.createDataFrame(rows, "bucket long, id long, text string")
    assert (
        buckets.assign_shards(members, 8)
        .groupBy("shard")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 16
    )
    verifier = buckets.Verifier(
        lambda member: int(member["text"]), lambda left, right: abs(left - right) <= 2
    )
    actual = buckets.find_verified_components(members, verifier, capacity=8)
    expected = cluster_brute_force(values, verifier.matches)
    assert sorted(actual.collect()) == [
        (node, root) for node, root in enumerate(expected) if node != root
    ]
