"""Bit-sliced Hamming distances, computed 64 at a time.

Fingerprints are transposed into bit planes in blocks of 64: word ``planes[bit, block]`` holds that
bit of each fingerprint in the block, one per lane. Distances from a probe to a whole block are
accumulated in the same layout, with one word for each bit of the 64 counters.
"""

import numpy as np

from airtally.llm.arrays import row_indices, ranges

BITS = LANES = 64
_ALL_LANES = np.uint64(2**LANES - 1)
_PLANES_BETWEEN_CHECKS = 8


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose ``fingerprints`` into bit planes, zero-padding the last block."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)


def find_close_pairs(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of fingerprints in the same bucket within Hamming distance ``radius``.

    Buckets are stored contiguously, so small ones share a block. Each fingerprint is compared with
    the lanes that follow it in its own bucket.
    """
    last = np.repeat(np.cumsum(bucket_sizes) - 1, bucket_sizes)
    first = np.arange(len(fingerprints)) + 1
    block_counts = np.where(first <= last, last // LANES - first // LANES + 1, 0)
    probes = row_indices(block_counts)
    blocks = ranges(first // LANES, block_counts)
    unused_below = np.maximum(first[probes] - blocks * LANES, 0).astype(np.uint64)
    unused_above = np.maximum((blocks + 1) * LANES - 1 - last[probes], 0).astype(
        np.uint64
    )
    lane_masks = (_ALL_LANES << unused_below) & (_ALL_LANES >> unused_above)
    probes, blocks, lane_masks = _filter_within_radius(
        fingerprints, probes, blocks, lane_masks, radius
    )
    match_idx, lane = np.nonzero(unpack_bits(lane_masks))
    return probes[match_idx], blocks[match_idx] * LANES + lane


def _filter_within_radius(
    fingerprints: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mask out lanes beyond ``radius`` from their probe, and prune blocks with no active lanes."""
    planes = to_bit_planes(fingerprints)
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counter_planes = [
        np.full(len(probes), _ALL_LANES * (bias >> pos & 1)) for pos in range(width)
    ]
    for bit in range(0, BITS, 2):
        probe_values = fingerprints[probes]
        diff_low, diff_high = (
            planes[i][blocks] ^ (probe_values >> i & 1) * _ALL_LANES
            for i in (bit, bit + 1)
        )
        # A carry-save adder adds both difference planes to the lowest counter bit in one step.
        parity = diff_low ^ diff_high
        carry = (diff_low & diff_high) | (parity & counter_planes[0])
        counter_planes[0] ^= parity
        for pos in range(1, width):
            counter_planes[pos], carry = (
                counter_planes[pos] ^ carry,
                counter_planes[pos] & carry,
            )
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            probes, blocks, lane_masks = (
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counter_planes = [plane[active] for plane in counter_planes]
    return probes, blocks, lane_masks
