"""Test that candidate line verification is efficient and misses no matches. All lines are synthetic."""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa

from fareloom.llm import buckets, edit_distance, folding, gram_bands
from tests.llm.prose import Writer, levenshtein


def make_spliced_pairs(count: int) -> list[list[str]]:
    writer, pairs = Writer(20), []
    for _ in range(count):
        line = edited = "".join(
            writer.choices("ab字", k=writer.choice([1, 20, 63, 64, 65, 128, 200]))
        )
        for _ in range(writer.randint(1, 4)):
            position, (num_deleted, num_inserted) = writer.randint(
                0, len(edited)
            ), writer.choices([0, 1, 5, 70], k=2)
            edited = (
                edited[:position]
                + "".join(writer.choices("ab字d", k=num_inserted))
                + edited[position + num_deleted :]
            )
        pairs.append(sorted([line, edited or "d"], key=len))
    return pairs


def create_bucket_members_df(spark, ids_by_bucket: list[list[int]]):
    rows = [
        (bucket, line_id)
        for bucket, line_ids in enumerate(ids_by_bucket)
        for line_id in line_ids
    ]
    return spark.createDataFrame(rows, "bucket long, id long")


def test_vectorized_verification_is_exact_at_distance_threshold(monkeypatch):
    monkeypatch.setattr(edit_distance, "LEAST_BULK_PAIRS", 1)
    monkeypatch.setattr(edit_distance, "TILES_PER_STEP", 50)
    pairs = make_spliced_pairs(120)
    texts = [text for pair in pairs for text in pair]
    pair_indices = np.arange(240).reshape(-1, 2)
    distances = np.array([levenshtein(*pair) for pair in pairs])
    matched, unresolved = edit_distance._verify_pairs_vectorized(
        texts, pair_indices, distances
    )
    assert matched.tolist() == list(range(120)) and not len(unresolved)
    exceeds_length_diff = distances > [
        len(longer) - len(shorter) for shorter, longer in pairs
    ]
    matched, unresolved = edit_distance._verify_pairs_vectorized(
        texts, pair_indices[exceeds_length_diff], distances[exceeds_length_diff] - 1
    )
    assert exceeds_length_diff.any() and not len(matched) and not len(unresolved)


def test_unrelated_lines_are_pruned_within_a_tenth_of_the_dp_tiles(monkeypatch):
    writer = Writer(21)
    original_fill_tiles = edit_distance._fill_tiles
    tile_counts = []

    def spy_fill_tiles(levels, *args):
        tile_counts.append(levels.shape[1])
        return original_fill_tiles(levels, *args)

    monkeypatch.setattr(edit_distance, "_fill_tiles", spy_fill_tiles)
    lines = [writer.words(250)[:1024] for _ in range(30)]
    pairs = list(combinations(range(30), 2))
    assert (
        len(list(edit_distance.possibly_similar(lines, pairs, 0.8)))
        < edit_distance.LEAST_BULK_PAIRS
    )
    assert sum(tile_counts) <= len(pairs) * 16 * 16 / 10


def test_fast_path_accepts_small_edits_without_false_positives():
    writer = Writer(22)
    lines = [writer.words(num_words) for num_words in (30, 100, 1000)]
    assert all(
        edit_distance.plainly_similar(line, writer.edited(line), 0.8) for line in lines
    )
    for shorter, longer in make_spliced_pairs(120):
        unmet_threshold = 1 - (levenshtein(shorter, longer) - 1) / len(longer)
        assert not edit_distance.plainly_similar(shorter, longer, unmet_threshold)
        assert not edit_distance.plainly_similar(longer, shorter, unmet_threshold)


def test_pairs_missed_by_probe_are_still_matched():
    writer = Writer(23)
    lines = [writer.words(25) for _ in range(20)]
    members = [
        {"text": line, "group": n}
        for n, line in enumerate(lines + [writer.edited(line) for line in lines])
    ]
    checks = (
        partial(check, similarity=0.8)
        for check in (edit_distance.are_similar, edit_distance.possibly_similar)
    )
    verifier = buckets.Verifier(
        lambda member: member["text"], *checks, probe=lambda left, right: False
    )
    assert sorted(buckets._find_shard_edges([(members, None)], verifier)) == [
        (n, n + 20) for n in range(20)
    ]


def test_drops_nested_buckets_and_keeps_overlapping_buckets(spark):
    members_df = create_bucket_members_df(
        spark, [[1, 2, 3, 4], [2, 3, 4], [3, 4], [4, 5], [5, 6, 7], [8, 9], [8, 9]]
    )
    assert {
        row.bucket for row in buckets.drop_nested_buckets(members_df).collect()
    } == {0, 3, 4, 6}


def test_bucket_dedup_distinguishes_buckets_with_repeated_members(spark):
    members_df = create_bucket_members_df(
        spark, [[1, 2, 1, 2], [3, 4, 3, 4], [5, 6], [6, 5]]
    )
    assert {
        row.bucket
        for row in buckets.deduplicate_candidate_buckets(members_df).collect()
    } == {0, 1, 2}


def test_letter_normalization_is_consistent_for_latin_and_mixed_scripts():
    latin = "".join(map(chr, range(256)))
    for line in (latin, latin + "Ω字", ""):
        assert folding.normalize_letters(line) == "".join(folding.normalize_words(line))


def test_signature_packing_round_trips(monkeypatch):
    monkeypatch.setattr(gram_bands, "LINES_PER_DEAL", 40)
    rng = np.random.default_rng(2)
    lengths = np.arange(50, 100, dtype=np.int32)
    code_points = rng.integers(97, 123, lengths.sum(), np.uint32)
    (signatures,) = gram_bands.compute_signatures(
        code_points, lengths, np.arange(50, dtype=np.uint64), 0.8
    )
    packed_batches = list(
        gram_bands._pack_signatures([signatures[:0], signatures[:1], signatures[1:]])
    )
    assert sum(map(len, packed_batches)) == 5
    assert (
        pa.Table.from_batches(gram_bands._unpack_signatures(packed_batches)).to_pydict()
        == signatures.to_pydict()
    )
