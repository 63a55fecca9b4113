"""Test prefiltering of lines that share an LSH band against an all-pairs signature comparison."""

import numpy as np
import pyarrow as pa

from fareloom.llm import gram_bands
from tests.llm.prose import cluster_brute_force


def pack_bit_planes(hashes: np.ndarray) -> np.ndarray:
    return np.hstack([np.packbits(hashes >> bit & 1, axis=1) for bit in range(8)])


def get_band_groups(hashes: np.ndarray, lengths: np.ndarray, band: int) -> list[int]:
    signatures = [row.tobytes() for row in pack_bit_planes(hashes)]
    columns = {
        "id": range(len(hashes)),
        "length": lengths,
        "width": [5] * len(hashes),
        "signature": signatures,
    }
    bucketed = pa.Table.from_batches(
        gram_bands._assign_to_buckets([pa.record_batch(columns)], (band,), 3)
    )
    candidates = gram_bands._prefilter_bucket(bucketed, 0.8).to_pydict()
    bucket_by_id = dict(zip(candidates["id"], candidates["bucket"]))
    return [bucket_by_id.get(line_id, line_id) for line_id in range(len(hashes))]


def test_band_groups_match_brute_force():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 256, (700, 128), np.uint8)
    lengths = rng.integers(90, 125, 700)
    for target, source in rng.integers(0, 700, (400, 2)):
        hashes[target] = np.where(rng.random(128) < 0.2, hashes[source], hashes[target])
    hashes[:60], lengths[:60], hashes[:650, 10:12] = hashes[0], 100, 7

    def is_candidate_pair(left: int, right: int) -> bool:
        min_length, max_length = sorted(lengths[[left, right]])
        differences = hashes[left] ^ hashes[right]
        return (
            5 * min_length >= 4 * max_length
            and not differences[10:12].any()
            and (differences & 15 == 0).sum() >= 29
        )

    assert get_band_groups(hashes, lengths, 5) == cluster_brute_force(
        list(range(700)), is_candidate_pair
    )


def test_large_near_duplicate_cluster_needs_few_comparisons_per_line(monkeypatch):
    original_agreement = gram_bands._agreement
    comparisons = []

    def spy_agreement(*args):
        comparisons.append(original_agreement(*args))
        return comparisons[-1]

    monkeypatch.setattr(gram_bands, "_agreement", spy_agreement)
    assert (
        get_band_groups(np.zeros((5000, 128), np.uint8), np.full(5000, 100), 0)
        == [0] * 5000
    )
    assert sum(pairs.size for pairs in comparisons) <= 10 * 5000
