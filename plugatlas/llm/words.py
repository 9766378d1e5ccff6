"""Tokenize batches of text into flat word arrays for vectorized processing within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word-level processing uses roughly 30 times the memory of the input text.
SLICE_BYTES = 2 << 20


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield (offset, slice) pairs of about ``SLICE_BYTES`` without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("")
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    starts = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1)]
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield int(start), texts[start:end]


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace into a flat, dictionary-encoded array of words.

    Per-word features are computed once per ``vocabulary`` entry and looked up through ``codes``.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy().astype(np.int64)
        self.owners: np.ndarray = (
            pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        )
        self.counts: np.ndarray = np.bincount(self.owners, minlength=len(texts))
        self.starts: np.ndarray = np.cumsum(self.counts) - self.counts

    def look_up(self, values: pa.Array) -> np.ndarray:
        """Return each word's entry in ``values``, which must be aligned with the vocabulary."""
        return values.to_numpy(zero_copy_only=False)[self.codes]

    def matching(self, pattern: str) -> np.ndarray:
        """Return a mask of the words that contain a match for the regex ``pattern``."""
        return self.look_up(pc.match_substring_regex(self.vocabulary, pattern))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owners, values, minlength=len(self.counts))


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed unsigned 64-bit values using the SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes ^ (hashes >> 31)
