import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from plugatlas.llm import packing, tokens
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import rows


def read_tokenizer_definition(name: str = packing.TOKENIZER_FILE) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", [packing.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(name):
    fragments = [
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1f",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\u1680",
    ]
    fragments += ["a", "word", "é", "'s", "'", "12", "!", "😀", "中", "<|endoftext|>"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    characters = [
        chr(code_point)
        for code_point in range(0, 0x32000, 3)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts += ["", "'s ".join(characters), "a" + " " * 1_200_000 + "b", "ab" * 100_000]
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = tokens.Encoder(read_tokenizer_definition(name))
    for text in texts:
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None, database=None)
@given(strategies.data(), strategies.sampled_from([1, 7, 16, 100]))
def test_best_fit_decreasing_matches_brute_force(data, window):
    lengths = data.draw(strategies.lists(strategies.integers(1, window), max_size=80))
    expected_loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in expected_loads if load + length <= window), default=0
        )
        if best_fit_load:
            expected_loads.remove(best_fit_load)
        expected_loads.append(best_fit_load + length)
    windows = packing.best_fit_decreasing(lengths, window)
    assert sorted(
        sum(lengths[index] for index in indices) for indices in windows
    ) == sorted(expected_loads)
    assert sorted(index for indices in windows for index in indices) == list(
        range(len(lengths))
    )


def test_packs_sample_corpus_losslessly_with_little_padding(
    spark, sample_dir, sample_documents, ids_of
):
    pieces = packing.packed_pieces(spark, sample_dir).collect()
    expected = []
    for doc_id, row in sorted(sample_documents.items()):
        ids = np.array(ids_of(row["text"]), "<u4")
        windows = (
            (start, ids[start : start + 1024]) for start in range(0, len(ids), 1024)
        )
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in windows
        ]
    assert sorted(piece[:5] for piece in pieces) == expected
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert max(
        token_counts.values()
    ) == 1024 and token_counts.total() > 0.98 * 1024 * len(token_counts)


def test_small_pools_round_trip_documents_regardless_of_row_order(spark, ids_of):
    texts = {n: generate_text(n, n % 37) for n in range(200)}
    options = {"window": 24, "pad_id": 7, "pool_pieces": 16}
    forward_df, reversed_df = (
        documents(spark, order(texts.items())).coalesce(1) for order in (list, reversed)
    )
    sequences = packing.pack_documents(forward_df, **options).collect()
    assert sequences == packing.pack_documents(reversed_df, **options).collect()
    doc_chunks = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        used = sum(piece.length for piece in sequence.pieces)
        assert ids[used:] == ([] if used in (1, 2, 4, 8, 16) else [7] * (24 - used))
        for piece in sequence.pieces:
            doc_chunks[piece.doc_id][piece.start] = ids[
                piece.offset : piece.offset + piece.length
            ]
    restored = {
        doc_id: [token for _, chunk in sorted(chunks.items()) for token in chunk]
        for doc_id, chunks in doc_chunks.items()
    }
    assert restored == {doc_id: ids_of(text) for doc_id, text in texts.items()}


@pytest.mark.parametrize(("words", "tasks"), [(5, 1), (5000, 4)])
def test_partition_count_depends_on_document_size(spark, words, tasks):
    docs_df = documents(
        spark, [(n, generate_text(n, words)) for n in range(8)]
    ).repartition(4)
    assert (
        packing.pack_documents(docs_df, min_task_bytes=20_000).rdd.getNumPartitions()
        == tasks
    )


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents, ids_of):
    pieces = packing.explode_pieces(packing.pack_documents(odd_documents)).collect()
    lengths = Counter(
        (doc_id, len(ids_of(text))) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
    assert (
        Counter(
            (piece.doc_id, piece.doc_tokens) for piece in pieces if piece.start == 0
        )
        == lengths
    )
    assert sum(piece.length for piece in pieces) == sum(
        length for _, length in lengths.elements()
    )
    assert not rows(packing.pack_documents(no_documents))
