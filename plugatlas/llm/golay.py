"""Fuzzy join keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords, its nearest codeword. After
one more bit flip, it decodes to the same codeword or, if it was at distance 3, to one of five neighbouring
codewords. A fingerprint is split into three segments, and a key combines one codeword from each selected segment.

If two fingerprints differ in at most two bits across those segments, some intermediate word is within one bit of
both. Each fingerprint produces that word's key by using a neighbouring codeword in at most one segment, so only 16
of the 216 combinations are needed. By the pigeonhole principle, up to four bit errors leave at most two in some
pair of segments, and up to eight leave at most two in some single segment.
"""

from itertools import combinations

import numpy as np

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, with one bit per coefficient.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12

# The bit offset and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

MAX_DISTANCE = 8


class GolayKeys:
    """Generates join keys such that fingerprints within Hamming distance ``max_distance`` share at least one."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance <= MAX_DISTANCE:
            raise ValueError(
                f"The distance must be from 0 to {MAX_DISTANCE} bits, not {max_distance}"
            )
        segments_per_key = 3 if max_distance <= 2 else 2 if max_distance <= 4 else 1
        self.segment_sets = list(combinations(range(len(SEGMENTS)), segments_per_key))
        self.corrections = _build_syndrome_table()

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the indices of each word's nearest codeword and five neighbouring codewords (-1 if it has none)."""
        corrections = self.corrections[_compute_syndromes(words)]
        return np.where(
            corrections >= 0, (words[:, None] ^ corrections) >> CHECK_BITS, -1
        )

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of join keys and the fingerprints they belong to."""
        decoded = [
            self.decode(fingerprints >> shift & (1 << width) - 1)
            for shift, width in SEGMENTS
        ]
        keys = []
        for set_idx, segments in enumerate(self.segment_sets):
            base_key = np.full(len(fingerprints), set_idx << INDEX_BITS * len(SEGMENTS))
            for segment in segments:
                base_key |= decoded[segment][:, 0] << INDEX_BITS * segment
            keys.append(base_key[:, None])
            for segment in segments:
                nearest = decoded[segment][:, :1]
                neighbours = decoded[segment][:, 1:]
                keys.append(
                    np.where(
                        neighbours >= 0,
                        base_key[:, None]
                        ^ (nearest ^ neighbours) << INDEX_BITS * segment,
                        -1,
                    )
                )
        keys = np.concatenate(keys, axis=1)
        return keys[keys >= 0], np.repeat(fingerprints, (keys >= 0).sum(axis=1))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder after division by the generator polynomial."""
    remainders = words.copy()
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        remainders ^= (remainders >> bit & 1) * (
            GENERATOR_POLYNOMIAL << bit - CHECK_BITS
        )
    return remainders


def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, lowest weight first, padded to six with -1."""
    bit_sets = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_sets])
    table = np.full((1 << CHECK_BITS, 6), -1)
    counts = np.zeros(1 << CHECK_BITS, int)
    for pattern, syndrome in zip(patterns, _compute_syndromes(patterns)):
        table[syndrome, counts[syndrome]] = pattern
        counts[syndrome] += 1
    return table
