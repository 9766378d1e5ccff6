"""Near-duplicate detection using SimHash fingerprints joined on Golay-code keys, with no false negatives.

Grouping scans the text once and never shuffles it. Identical fingerprints are deduplicated before the join. At the
default Hamming distance of 2, join keys have 36 bits, so unrelated fingerprints rarely collide even among billions.
Large clusters of near-duplicates do share keys; these skewed buckets are split on finer keys so that the cost is
linear in the cluster size rather than quadratic.
"""

import math
from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
)

from plugatlas.llm.corpus import document_key, read_table, row_struct
from plugatlas.llm.golay import GolayKeys
from plugatlas.llm.links import UnionFind, count_slices, assign_tiles
from plugatlas.operators.components import connected_components
from plugatlas.operators.skew import skew_join
from plugatlas.sizing import ensure_parallelism, repartition_by_key
from plugatlas.storage.scratch import materialize

SHINGLE_SEED = 42

_FINGERPRINT_BITS = 64
_TILE_KEYS = ("key", "low", "high")

# Approximate number of skewed buckets per fingerprint in a large cluster. It would be tiled in each of them.
_BUCKETS_PER_MEMBER = 8


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit SimHash fingerprint. A bit is set if it is set in over half of the shingle hashes.

    Only ASCII letters are lowercased. Text with fewer than ``shingle_words`` words forms a single shingle.
    Null text and text with no words hash to zero.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(coalesce(text, lit("")).cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, slice_rows: int = 256
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect distinct ``fingerprint`` values within ``max_distance`` bits.

    Each task verifies the candidate pairs that share a key and emits a spanning forest of the matches, which has
    the same connected components as the full set of matching pairs.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile_ids, batch_fingerprints in _rebatch_by_tile(batches):
            yield _link_near_pairs(tile_ids, batch_fingerprints, max_distance)

    tiles = tile_fingerprints(fingerprints, max_distance, slice_rows)
    return (
        tiles.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(verify_candidates, "node long, other long")
    )


def tile_fingerprints(
    fingerprints: DataFrame, max_distance: int, slice_rows: int
) -> DataFrame:
    """Assign each ``fingerprint`` to tiles so that every pair within ``max_distance`` bits shares a tile.

    Both the tile size and the number of tiles per fingerprint are bounded. Tiling replicates a row once per slice
    of its bucket, so skewed buckets are rekeyed by Hamming neighbors when that is cheaper.
    """
    golay = GolayKeys(max_distance)
    radius = math.ceil(max_distance / 2)

    def add_join_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(golay.keys(batch["fingerprint"].to_numpy())),
                ["key", "fingerprint"],
            )

    keyed = fingerprints.select("fingerprint").mapInArrow(
        add_join_keys, "key long, fingerprint long"
    )
    bucketed, max_slices = count_slices(keyed, ["key"], slice_rows)
    skew_threshold = math.ceil(
        sum(math.comb(_FINGERPRINT_BITS, flips) for flips in range(radius + 1))
        / _BUCKETS_PER_MEMBER
    )
    if max_slices > skew_threshold:
        is_skewed = col("slices") > skew_threshold
        skewed = repartition_by_key(
            bucketed.filter(is_skewed).select("fingerprint"), "fingerprint"
        ).distinct()
        rekeyed, _ = count_slices(
            _explode_hamming_neighbors(materialize(skewed), radius), ["key"], slice_rows
        )
        bucketed = bucketed.filter(~is_skewed).unionByName(rekeyed)
    return assign_tiles(bucketed, "fingerprint").select(*_TILE_KEYS, "fingerprint")


def _explode_hamming_neighbors(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Emit one ``key`` for each value within Hamming distance ``radius`` of a fingerprint.

    Fingerprints within ``2 * radius`` bits share a key. Regardless of input size, the number of distinct
    fingerprints per key never exceeds the number of keys per fingerprint.
    """
    neighbors = fingerprints.select(
        col("fingerprint").alias("key"),
        "fingerprint",
        lit(_FINGERPRINT_BITS).alias("bit"),
    )
    for _ in range(radius):
        # Flip bits in descending order; -1 is a sentinel for no further flips.
        next_bit = explode(sequence(lit(-1), greatest(col("bit") - 1, lit(-1))))
        neighbors = neighbors.withColumn("bit", next_bit).withColumn(
            "key", expr("if(bit < 0, key, key ^ shiftleft(1L, bit))")
        )
    return neighbors.drop("bit")


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Align sorted batches to tile boundaries, yielding ascending per-row tile IDs and the fingerprints."""
    pending = np.empty((len(_TILE_KEYS) + 1, 0), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [pending, [column.to_numpy() for column in batch.columns]], axis=1
        )
        tile_ids = (
            np.diff(rows[:-1], axis=1, prepend=rows[:-1, :1]).any(axis=0).cumsum()
        )
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        yield tile_ids[:last_tile_start], rows[-1, :last_tile_start]
        pending = rows[:, last_tile_start:]
    yield np.zeros(pending.shape[1], np.int64), pending[-1]


def _link_near_pairs(
    tile_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of matching pairs, comparing rows at increasing offsets in all tiles at once."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    union_find = UnionFind(len(nodes))
    bits = fingerprints.view(np.uint64)
    tile_ends = np.searchsorted(tile_ids, tile_ids, side="right")
    rows = np.arange(len(tile_ids))
    for offset in count(1):
        rows = rows[rows + offset < tile_ends[rows]]
        if not len(rows):
            break
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        union_find.link(node_indices[matches], node_indices[matches + offset])
    is_non_root = union_find.roots != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[is_non_root], nodes[union_find.roots[is_non_root]]], ["node", "other"]
    )


def group_similar_documents(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``document`` key, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and each component is labeled with
    its smallest document ID. Null and empty texts have fingerprint zero and are matched like any other. Rows with
    null IDs are included; a component with only such rows has a null ID. Empty input produces an empty result.
    """
    fingerprints = materialize(
        documents.select(
            document_key(), simhash(col("text"), shingle_words).alias("fingerprint")
        )
    )
    stats = fingerprints.groupBy("fingerprint").agg(
        F.min("document.doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    unique_fingerprints = materialize(stats)

    edges = materialize(link_fingerprints(unique_fingerprints, max_distance))
    endpoints = edges.select(
        explode(array("node", "other")).alias("fingerprint")
    ).distinct()
    nodes = (
        unique_fingerprints.join(endpoints, "fingerprint", "semi")
        .select("fingerprint", "first_id")
        .toDF("node", "label")
    )
    components = connected_components(nodes, edges).toDF("fingerprint", "label")
    duplicates = unique_fingerprints.join(components, "fingerprint", "left").filter(
        "copies > 1 OR label IS NOT NULL"
    )
    labeled = duplicates.select(
        "fingerprint", "copies", coalesce("label", "first_id").alias("component_id")
    )

    grouped = skew_join(fingerprints, labeled, ["fingerprint"], "copies", "left")
    component_id = coalesce("component_id", "document.doc_id")
    return grouped.select("document", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the rows whose ID equals their ``component_id`` from ``group_similar_documents``.

    Rows are returned unchanged, with exact duplicates removed.
    """
    groups = group_similar_documents(documents, shingle_words, max_distance)
    near_duplicates = groups.filter(
        ~col("document.doc_id").eqNullSafe(col("component_id"))
    ).select("document")
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    deduplicated = (
        documents.select(row_struct(), document_key())
        .withColumn("copy_no", row_number)
        .filter("copy_no = 1")
    )
    return deduplicated.join(near_duplicates, "document", "anti").select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a maximum Hamming distance of 2."""
    groups = group_similar_documents(
        ensure_parallelism(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select(
        "document.doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )
