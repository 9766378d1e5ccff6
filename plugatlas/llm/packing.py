"""Pack documents into training sequences using best-fit decreasing (Ding et al., ICML 2024).

A document longer than the context window is first split into as many full windows as possible. The remainders
are then placed, longest first, into the open window with the tightest fit, so no document is split unnecessarily.

Each task packs its own rows in bounded pools of pieces, with no shuffle. The space wasted by best-fit decreasing
falls with the square root of the pool size, so a larger pool would gain little.
"""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    monotonically_increasing_id,
    octet_length,
    substr,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from plugatlas.llm.corpus import doc_id, read_table
from plugatlas.llm.tokens import TOKEN_ID_DTYPE, Encoder

TOKENIZER_FILE = "byte_bpe_50k.json"

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct({name: pa.int64() for name in _PIECE_FIELDS})),
    }
)
_SEQUENCES_PER_BATCH = 1024


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


class WindowCapacityTree:
    """Windows indexed by remaining capacity, with a segment tree of the maximum capacity in each range."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, window_index: int, capacity: int) -> None:
        self._by_room[capacity].append(window_index)
        self._set_leaf(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` tokens. Return its index and capacity, or None if none fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        capacity = node - self._leaves
        window_index = self._by_room[capacity].pop()
        if not self._by_room[capacity]:
            self._set_leaf(capacity, 0)
        return window_index, capacity

    def _set_leaf(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            node, value = node // 2, max(value, self._greatest[node ^ 1])


def best_fit_decreasing(lengths: Sequence[int], window: int) -> list[list[int]]:
    """Bin-pack positive ``lengths`` and return the indices in each window. Ties are placed in input order."""
    windows = []
    open_windows = WindowCapacityTree(window)
    for index in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        window_index, capacity = open_windows.take_tightest(lengths[index]) or (
            len(windows),
            window,
        )
        if window_index == len(windows):
            windows.append([])
        windows[window_index].append(index)
        open_windows.add(window_index, capacity - lengths[index])
    return windows


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    *,
    window: int = 1024,
    eos_id: int = 0,
    pad_id: int = 0,
    pool_pieces: int = 16_384,
    min_task_rows: int = 2048,
    min_task_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per packed sequence: a unique ``sequence_id``, its token ``ids`` and its document ``pieces``.

    ``ids`` are little-endian uint32 values, padded to the window size unless their count is a power of two.
    Each piece has ``doc_id``, ``start`` within its document, ``length``, ``doc_tokens`` and ``offset`` within the
    sequence. Every document ends with ``eos_id``, so null or empty text yields only that token. Each row is a
    separate document, even if its id is null or duplicated. Empty input yields no sequences.

    The tokenizer file defaults to the one in ``TOKENIZER_DIR`` and is only needed on the driver. Partitions are
    coalesced until they average ``min_task_rows`` rows or ``min_task_bytes`` of text, since each leaves a partially
    filled window. Rows are sorted within partitions so that a retried task builds the same sequences.
    """
    tokenizer_json = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ).read_text(encoding="utf-8")
    eos_suffix = np.array([eos_id], TOKEN_ID_DTYPE)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        tokenized = (
            (
                document_id.as_py(),
                np.concatenate([encoder.encode(text.as_py() or ""), eos_suffix]),
            )
            for batch in batches
            for document_id, text in zip(batch["doc_id"], batch["text"])
        )
        rows = (
            _build_sequence_row(pieces, window, pad_id)
            for pieces in _iter_sequences(tokenized, window, pool_pieces)
        )
        while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)

    texts = _coalesce_small_partitions(
        documents.select(doc_id(), "text"), min_task_rows, min_task_bytes
    )
    sorted_texts = texts.sortWithinPartitions(xxhash64("doc_id"), "text")
    packed = sorted_texts.mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )
    return packed.select(
        monotonically_increasing_id().alias("sequence_id"), "ids", "pieces"
    )


def _coalesce_small_partitions(
    texts: DataFrame, min_rows: int, min_bytes: int
) -> DataFrame:
    """Coalesce undersized partitions. The row count is checked before the byte size, as it avoids reading text."""
    partitions_by_rows = math.ceil(texts.count() / min_rows)
    if partitions_by_rows >= texts.rdd.getNumPartitions():
        return texts
    partitions_by_bytes = math.ceil(
        texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0] / min_bytes
    )
    return texts.coalesce(max(partitions_by_rows, partitions_by_bytes, 1))


def _iter_sequences(
    documents: Iterable[tuple[int | None, np.ndarray]], window: int, pool_pieces: int
) -> Iterator[list[Piece]]:
    """Yield full windows immediately, and pack the buffered remainders when the pool fills or the input ends."""
    pool: list[Piece] = []

    def flush_pool() -> Iterator[list[Piece]]:
        for indices in best_fit_decreasing([len(piece.ids) for piece in pool], window):
            yield [pool[index] for index in indices]
        pool.clear()

    for document_id, ids in documents:
        remainder_start = len(ids) - len(ids) % window
        for start in range(0, remainder_start, window):
            yield [Piece(document_id, start, len(ids), ids[start : start + window])]
        if remainder_start < len(ids):
            pool.append(
                Piece(
                    document_id, remainder_start, len(ids), ids[remainder_start:].copy()
                )
            )
        if len(pool) == pool_pieces:
            yield from flush_pool()
    yield from flush_pool()


def _build_sequence_row(pieces: list[Piece], window: int, pad_id: int) -> dict:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    padding = np.full(
        0 if offset.bit_count() == 1 else window - offset, pad_id, TOKEN_ID_DTYPE
    )
    return {
        "ids": b"".join([*(piece.ids for piece in pieces), padding]),
        "pieces": piece_metadata,
    }


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``ids`` sliced from the sequence and their checksum."""
    byte_offset, byte_length = (
        (col(name) * TOKEN_ID_DTYPE.itemsize).cast("int")
        for name in ("offset", "length")
    )
    pieces = sequences.select("*", inline("pieces")).withColumn(
        "ids", substr("ids", byte_offset + 1, byte_length)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the location of every document piece."""
    return explode_pieces(
        pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("ids")
