"""Small test corpora. All texts and vectors are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row document size score shard slot weight place block copies copy_no fingerprint component_id template lines "
    "dropped_lines key node group rank start offset matches draw quality point digest rows turn"
).split()


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ren", "tu", "sa", "ve", "no"),
) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    ).capitalize()


# Nulls in every column, empty and blank texts, a very long text, ties, a duplicate row and a reused ID.
EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n\x0b\x0c ", "en", None),
    (4, generate_text(4, 120_000), "en", "b"),
    (5, generate_text(5, 40), "de", "b"),
    (6, generate_text(5, 40), "de", "b"),
    (7, generate_text(7, 30), "en", "é"),
    (7, generate_text(7, 30), "en", "é"),
    (8, "Ünï 😀 code\x00 <|endoftext|> 12", "fr", "B"),
    (8, generate_text(8, 25), "fr", "B"),
    (None, generate_text(9, 50), "en", "a"),
    (None, None, None, None),
    (-(2**63), "one", "en", ""),
    (2**63 - 1, "two words", "en", ""),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    rows_with_defaults = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows_with_defaults],
        DOCUMENT_SCHEMA,
    )
    return spark.createDataFrame(table)


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], element_type: pa.DataType = pa.float32()
) -> DataFrame:
    """Create an embeddings DataFrame from ``(vec_id, embedding[, label])`` tuples."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(element_type), "label": pa.int32()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def reference_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
