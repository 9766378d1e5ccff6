"""Encode text to token IDs using a ``tokenizers`` JSON definition.

``tokenizers`` also tracks token offsets, which costs more than the BPE merges themselves. Plain byte-level BPE
therefore runs on ``tiktoken`` with the definition's vocabulary, producing the same IDs in a quarter of the time.
All other definitions fall back to ``tokenizers``.
"""

import json
from itertools import pairwise

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

# Regex that a byte-level tokenizer uses to split text before applying merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A byte-level vocabulary maps these bytes to themselves and all others to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# On words or whitespace runs many times this length, tiktoken may take quadratic time or overflow the stack.
_LONG_RUN_CHARS = 4096


class Encoder:
    """Encodes text without truncating it or adding special tokens. Special tokens in the text are recognized."""

    def __init__(self, definition: str):
        self._definition = definition
        self._fast = _to_tiktoken(json.loads(definition))
        self._general: Tokenizer | None = None

    def encode(self, text: str) -> np.ndarray:
        if self._fast and not _has_long_run(text):
            return self._fast.encode_to_numpy(text, allowed_special="all").astype(
                TOKEN_ID_DTYPE, copy=False
            )
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )


def _has_long_run(text: str) -> bool:
    chunks = (
        text[end - _LONG_RUN_CHARS : end]
        for end in range(_LONG_RUN_CHARS, len(text), _LONG_RUN_CHARS)
    )
    return any(len(chunk.split(maxsplit=1)) < 2 for chunk in chunks)


def _to_tiktoken(definition: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with IDs in merge order to a tiktoken encoding. Otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    ) != ("BPE", "ByteLevel", True):
        return None
    unsupported_options = [definition["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        token[name]
        for token in added_tokens
        for name in ("lstrip", "rstrip", "single_word")
    ]
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if any(unsupported_options) or any(
        prev_id >= next_id for prev_id, next_id in pairwise(merged_ids)
    ):
        return None

    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
    )
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    regular_tokens = (
        (token, rank)
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    )
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in regular_tokens
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
