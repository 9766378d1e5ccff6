"""Boilerplate line removal using a fixed-depth template tree (based on Drain: He, Zhu, Zheng and Lyu, ICWS 2017).

Tokens that look like variable values are masked. Each line is then routed to a leaf by its token count and leading
tokens. Within a leaf, lines that all match at enough positions share a template. The remaining positions become
wildcards, wherever they occur.

A log parser merges the lines of a leaf sequentially, which would put a skewed leaf in a single task and make the
result depend on line order. Here, identical lines are counted with a regular aggregation, and the distinct lines of
a leaf are compared in blocks. A line left unresolved by its own block is then compared against all the others.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    array_sort,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from plugatlas.llm.corpus import document_key, read_table, row_struct
from plugatlas.llm.line_matching import Block, Line, Match, RecurrenceRule
from plugatlas.llm.words import TokenizedTexts, splitmix64_hash, iter_text_slices
from plugatlas.operators.skew import skew_join
from plugatlas.sizing import broadcast_if_small, ensure_parallelism, repartition_by_key
from plugatlas.storage.scratch import materialize, materialize_with_metrics

# Matches numbers, dates, ids, email addresses and URLs.
VALUE_TOKEN_PATTERN = r"[0-9@]|://"

# Approximate limits on the distinct lines and tokens per block. A leaf is split by whichever is reached first.
BLOCK_LINES, BLOCK_TOKENS = 1024, 1 << 20

_BATCH_ROWS = 4096
_RECURRENCE_SCHEMA = pa.schema(
    {"wording": pa.int64(), "recurs": pa.bool_(), "is_preceded": pa.bool_()}
)
_MATCH_SCHEMA = pa.schema(
    {
        "wording": pa.int64(),
        "n_tokens": pa.int32(),
        "positions": pa.string(),
        "rows": pa.list_(pa.int64()),
        "is_earlier": pa.bool_(),
    }
)


@dataclass(frozen=True)
class TemplateTree:
    """Rules for generalising lines into templates. Leaves, tokens and masked lines (``wording``) use 64-bit hashes."""

    # Number of leading tokens that select the leaf, after routing by token count.
    depth: int = 2
    # A template must keep at least this fraction of its tokens constant, and no fewer than ``min_constants``.
    similarity: float = 0.7
    min_constants: int = 5

    def parse(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each line's token count, leaf hash and masked-line hash."""
        words = TokenizedTexts(lines)

        # Hash each token with its position, so that the hash of any token range is a difference of prefix sums.
        positions = np.arange(len(words.codes)) - words.starts[words.owners]
        prefix_sums = np.zeros(len(positions) + 1, np.uint64)
        np.cumsum(
            splitmix64_hash(self._masked_tokens(words) + positions.astype(np.uint64)),
            out=prefix_sums[1:],
        )
        base_hashes = splitmix64_hash(-words.counts) - prefix_sums[words.starts]
        leaf_hashes = (
            base_hashes
            + prefix_sums[words.starts + np.minimum(words.counts, self.depth)]
        )
        line_hashes = base_hashes + prefix_sums[words.starts + words.counts]
        return (
            words.counts.astype(np.int32),
            leaf_hashes.view(np.int64),
            line_hashes.view(np.int64),
        )

    def tokens(self, lines: pa.Array) -> list[np.ndarray]:
        """Return the masked token hashes of each line."""
        words = TokenizedTexts(lines)
        return np.split(self._masked_tokens(words), words.starts[1:])

    def constants(self, n_tokens: int) -> int:
        """Return the minimum number of constant tokens for a template of this length."""
        return max(
            math.ceil(n_tokens * self.similarity - 1e-9),
            min(n_tokens, self.min_constants),
        )

    @staticmethod
    def _masked_tokens(words: TokenizedTexts) -> np.ndarray:
        """Hash each token, masking values with a shared hash unless they make up over two thirds of the line."""
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        is_value = words.matching(VALUE_TOKEN_PATTERN)
        should_mask = 3 * words.total(is_value) <= 2 * words.counts
        return np.where(is_value & should_mask[words.owners], 1, hashes[words.codes])


def find_boilerplate(
    documents: DataFrame,
    min_documents: int = 3,
    keep_first: bool = False,
    tree: TemplateTree = TemplateTree(),
    long_tokens: int = 50,
) -> DataFrame:
    """Find the lines whose template occurs in at least ``min_documents`` rows.

    Returns a ``document`` key and sorted, zero-based ``dropped_lines`` for each document that has boilerplate. With
    ``keep_first``, a line is kept if no document with a smaller id shares any of its recurring templates.

    Lines longer than ``long_tokens`` tokens do not match by chance, so two documents are enough: such a line is
    also reported whenever a document with a smaller id shares one of its templates. The first document of a pair
    keeps its copy.
    """
    rule = RecurrenceRule(min_documents, long_tokens)
    occurrences = materialize(_explode_lines(documents, tree))
    line_stats = occurrences.groupBy("leaf", "n_tokens", "wording").agg(
        count_if("is_new").alias("documents"),
        F.count("*").alias("uses"),
        F.min("doc_id").alias("first_id"),
    )
    flags = _compare_lines(
        documents, _get_candidate_lines(occurrences, line_stats, tree, rule), tree, rule
    )
    with_flags = line_stats.join(flags, "wording", "left").fillna(
        False, ["recurs", "is_preceded"]
    )
    recurs = col("recurs") | (col("documents") >= min_documents)
    is_long_duplicate = (col("n_tokens") > long_tokens) & (col("documents") > 1)
    drops_first = col("is_preceded") if keep_first else col("is_preceded") | recurs
    recurring = with_flags.where(recurs | is_long_duplicate | drops_first)
    recurring = recurring.select(
        "wording", "uses", "first_id", drops_first.alias("drops_first")
    )
    matches = skew_join(
        occurrences.select("doc_id", "text_hash", "line_no", "wording"),
        recurring,
        ["wording"],
        "uses",
    )
    matches = matches.where(
        col("drops_first") | ~col("doc_id").eqNullSafe(col("first_id"))
    )
    by_document = matches.groupBy(struct("doc_id", "text_hash").alias("document"))
    return by_document.agg(array_sort(collect_set("line_no")).alias("dropped_lines"))


def strip_boilerplate(documents: DataFrame, **options) -> DataFrame:
    """Return each input row as a ``row`` struct, with its cleaned ``text``, ``n_lines`` and ``dropped_lines``.

    See ``find_boilerplate`` for the options. Text is split on line feeds, and the remaining lines are kept verbatim
    and in order. Blank lines are never dropped. Null text stays null, and text with every line dropped becomes
    empty. A duplicate row counts as another document; a line repeated within a document does not. Null ids sort
    last.
    """
    boilerplate = find_boilerplate(documents, **options)
    joined = documents.select(row_struct(), document_key()).join(
        boilerplate, "document", "left"
    )
    dropped_lines = coalesce("dropped_lines", array().cast("array<int>")).alias(
        "dropped_lines"
    )
    with_lines = joined.select(
        "row", dropped_lines, split("row.text", "\n").alias("lines")
    )
    kept_lines = array_except(
        sequence(lit(0), array_size("lines") - 1), "dropped_lines"
    )
    text = array_join(
        transform(kept_lines, lambda line_no: col("lines")[line_no]), "\n"
    )
    n_lines = coalesce(array_size("lines"), lit(0))
    return with_lines.select(
        "row", text.alias("text"), n_lines.alias("n_lines"), "dropped_lines"
    )


def drop_recurring_lines(documents: DataFrame, **options) -> DataFrame:
    """Clean ``text`` with ``strip_boilerplate``, preserving the input's rows and columns."""
    stripped = strip_boilerplate(documents, **options)
    return stripped.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _explode_lines(documents: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one row per non-blank line. ``is_new`` marks a masked line's first occurrence in each input row."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in iter_text_slices(batch["text"]):
                yield _parse_documents(batch["document"][offset:], texts, tree)

    key = (
        document_key()
        .withField("row_no", monotonically_increasing_id())
        .alias("document")
    )
    schema = "doc_id long, text_hash long, row_no long, line_no int, n_tokens int, leaf long, wording long"
    return documents.select(key, "text").mapInArrow(
        parse_batches, f"{schema}, is_new boolean"
    )


def _parse_documents(
    keys: pa.StructArray, texts: pa.Array, tree: TemplateTree
) -> pa.RecordBatch:
    lines = pc.split_pattern(texts, "\n")
    token_counts, leaf_hashes, line_hashes = tree.parse(lines.flatten())
    idx = np.flatnonzero(token_counts)
    doc_idx = pc.list_parent_indices(lines).to_numpy()[idx]
    is_new = np.zeros(len(idx), bool)
    is_new[np.unique(line_hashes[idx] + doc_idx, return_index=True)[1]] = True
    line_no = (idx - lines.offsets.to_numpy()[doc_idx]).astype(np.int32)
    columns = [
        *keys.take(doc_idx).flatten(),
        line_no,
        token_counts[idx],
        leaf_hashes[idx],
        line_hashes[idx],
        is_new,
    ]
    names = [
        "doc_id",
        "text_hash",
        "row_no",
        "line_no",
        "n_tokens",
        "leaf",
        "wording",
        "is_new",
    ]
    return pa.record_batch(columns, names)


def _get_candidate_lines(
    occurrences: DataFrame,
    line_stats: DataFrame,
    tree: TemplateTree,
    rule: RecurrenceRule,
) -> DataFrame:
    """Return the masked lines that share a leaf, each with its first ``rows`` and one source location (``place``)."""
    leaf_stats = line_stats.groupBy("leaf", "n_tokens").agg(
        F.count("*").alias("lines"), F.sum("uses").alias("uses")
    )
    candidate_leaves = leaf_stats.where(
        (col("lines") > 1) & (col("n_tokens") > tree.min_constants)
    )
    n_blocks = ceil(
        col("lines") * greatest(lit(1 / BLOCK_LINES), col("n_tokens") / BLOCK_TOKENS)
    )
    leaves = candidate_leaves.select("leaf", "uses", n_blocks.alias("blocks"))
    row_number = F.row_number().over(
        Window.partitionBy("wording").orderBy(asc_nulls_last("doc_id"), "row_no")
    )
    ranked = skew_join(
        occurrences.where("is_new"), leaves, ["leaf"], "uses"
    ).withColumn("turn", row_number)
    by_line = ranked.where(col("turn") <= max(rule.min_documents, 1)).groupBy(
        "wording", "leaf", "blocks"
    )
    location = struct(struct("doc_id", "text_hash").alias("document"), "line_no")
    return by_line.agg(
        collect_list("row_no").alias("rows"),
        F.min("doc_id").alias("first_id"),
        F.min(location).alias("place"),
    )


def _with_text(lines: DataFrame, count: int, documents: DataFrame) -> DataFrame:
    """Look up a source text for each masked line.

    The lookup is deferred because most lines are the only one in their leaf, so their text is never needed.
    """
    locations = lines.groupBy("place.document").agg(
        collect_list(struct("wording", "place.line_no")).alias("places")
    )
    joined = documents.select(document_key(), "text").join(
        broadcast_if_small(materialize(locations), count), "document"
    )
    with_lines = joined.select(
        "places", explode(array(split("text", "\n"))).alias("lines")
    )
    texts = transform(
        "places",
        lambda location: location.withField("text", col("lines")[location["line_no"]]),
    )
    line_texts = (
        with_lines.select(inline(texts))
        .select("wording", "text")
        .dropDuplicates(["wording"])
    )
    return line_texts.join(lines.drop("place").hint("merge"), "wording")


def _compare_lines(
    documents: DataFrame, lines: DataFrame, tree: TemplateTree, rule: RecurrenceRule
) -> DataFrame:
    """Apply ``RecurrenceRule.judge`` to each masked line across its whole leaf, keeping those with either flag set."""

    def compare_within_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, group in groupby(_iter_lines(batches, tree), itemgetter(0)):
            block = Block(line for _, line in group)
            for line in block.lines:
                yield line.wording, *rule.judge(
                    block.matches(line), len(line.tokens), line.constants
                )

    lines, metrics = materialize_with_metrics(
        lines, lines=F.count("*"), crowded=count_if(col("blocks") > 1)
    )
    members = _with_text(lines, metrics["lines"], documents)
    members = members.withColumns(
        {"block": pmod("wording", "blocks"), "is_visitor": lit(False)}
    )
    if metrics["crowded"]:
        members = materialize(members)
    flags = _map_sorted_groups(
        members, ["leaf", "block"], [], compare_within_blocks, _RECURRENCE_SCHEMA
    )
    if metrics["crowded"]:
        flags = materialize(flags)
        multi_block_lines = members.where(col("blocks") > 1)
        unresolved = multi_block_lines.join(
            flags.where("is_preceded"), "wording", "left_anti"
        )
        all_flags = flags.unionByName(
            _compare_across_blocks(unresolved, multi_block_lines, tree, rule)
        )
        flags = all_flags.groupBy("wording").agg(
            *(F.max(name).alias(name) for name in ("recurs", "is_preceded"))
        )
    return flags.where(col("recurs") | col("is_preceded"))


def _compare_across_blocks(
    lines: DataFrame, members: DataFrame, tree: TemplateTree, rule: RecurrenceRule
) -> DataFrame:
    """Probe every block of each line's leaf, and apply the recurrence rule to the combined matches."""

    def probe_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current_key, block = None, None
        for (*block_key, is_probe), group in groupby(
            _iter_lines(batches, tree), itemgetter(0)
        ):
            if not is_probe:
                current_key = block_key
                block = Block(line for _, line in group)
            elif block_key == current_key:
                for _, line in group:
                    for positions, rows, is_earlier in rule.merge(block.matches(line)):
                        yield line.wording, len(line.tokens), hex(positions), list(
                            rows
                        ), is_earlier

    def evaluate_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        match_rows = (row for batch in batches for row in batch.to_pylist())
        for (line_hash, n_tokens), group in groupby(
            match_rows, itemgetter("wording", "n_tokens")
        ):
            matches = (
                Match(
                    int(row["positions"], 16), frozenset(row["rows"]), row["is_earlier"]
                )
                for row in group
            )
            yield line_hash, *rule.judge(matches, n_tokens, tree.constants(n_tokens))

    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    probes = lines.withColumn("block", block_ids).withColumn("is_visitor", lit(True))
    matched = _map_sorted_groups(
        members.unionByName(probes),
        ["leaf", "block"],
        ["is_visitor"],
        probe_blocks,
        _MATCH_SCHEMA,
    )
    return _map_sorted_groups(
        matched, ["wording"], [], evaluate_matches, _RECURRENCE_SCHEMA
    )


def _iter_lines(
    batches: Iterator[pa.RecordBatch], tree: TemplateTree
) -> Iterator[tuple[tuple, Line]]:
    """Yield ``((leaf, block, is_visitor), line)`` pairs. ``is_visitor`` marks lines that only probe the block."""
    for batch in batches:
        for offset, texts in iter_text_slices(batch["text"]):
            rows = batch.drop_columns("text").slice(offset, len(texts)).to_pylist()
            for row, tokens in zip(rows, tree.tokens(texts)):
                first_id = math.inf if row["first_id"] is None else row["first_id"]
                line = Line(
                    row["wording"],
                    tokens,
                    tree.constants(len(tokens)),
                    row["rows"],
                    first_id,
                )
                yield (row["leaf"], row["block"], row["is_visitor"]), line


def _map_sorted_groups(
    rows: DataFrame,
    keys: list[str],
    sort_cols: list[str],
    func: Callable[..., Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream complete groups through ``func``. One call per partition is much cheaper than one per small group."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(batches)
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)

    return (
        repartition_by_key(rows, *keys)
        .sortWithinPartitions(*keys, *sort_cols)
        .mapInArrow(process_partition, from_arrow_schema(schema))
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, returning the cleaned text and dropped line numbers."""
    stripped = strip_boilerplate(
        ensure_parallelism(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    return stripped.select(
        "row.doc_id",
        "text",
        "n_lines",
        size("dropped_lines").alias("n_dropped"),
        "dropped_lines",
    )
