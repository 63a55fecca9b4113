"""Bucket keys for finding 64-bit fingerprints within a Hamming radius, based on the pigeonhole principle.

Split the bits into ``b`` blocks. Fingerprints that differ in at most ``r`` bits have at least ``b - r`` identical
blocks, so they match on at least one combination of ``b - r`` blocks (Manku, Jain and Das Sarma, 2007).
"""

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import array, posexplode

FINGERPRINT_BITS = 64
ALL_BITS_MASK = 2**FINGERPRINT_BITS - 1


def to_signed_long(value: int) -> int:
    """Reinterpret an unsigned 64-bit integer as a signed long."""
    return value - 2**FINGERPRINT_BITS if value >> (FINGERPRINT_BITS - 1) else value


def split_mask(mask: int, num_blocks: int) -> list[int]:
    """Distribute the set bits of ``mask`` round-robin across ``num_blocks`` masks of nearly equal size."""
    set_bits = [
        1 << position for position in range(FINGERPRINT_BITS) if mask >> position & 1
    ]
    return [sum(set_bits[block::num_blocks]) for block in range(num_blocks)]


def choose_key_masks(radius: int, num_fingerprints: int, bucket_size: int) -> list[int]:
    """Return the fewest key masks that limit each bucket to about ``bucket_size`` unrelated fingerprints.

    Larger inputs get more and longer keys. The choice does not affect which pairs can be found.
    """
    if not 0 <= radius < FINGERPRINT_BITS // 4:
        raise ValueError(
            f"the radius must be from 0 to {FINGERPRINT_BITS // 4 - 1} bits"
        )
    num_blocks = radius + 1
    while num_fingerprints > bucket_size * 2 ** (
        FINGERPRINT_BITS * (num_blocks - radius) / num_blocks
    ):
        num_blocks += 1
    return [
        sum(blocks)
        for blocks in combinations(
            split_mask(ALL_BITS_MASK, num_blocks), num_blocks - radius
        )
    ]


def explode_bucket_keys(fingerprint: Column, masks: list[int]) -> Column:
    """Explode a fingerprint into ``(mask, key)`` rows holding each mask's index and the masked bits."""
    return posexplode(
        array(*(fingerprint.bitwiseAND(to_signed_long(mask)) for mask in masks))
    ).alias("mask", "key")
