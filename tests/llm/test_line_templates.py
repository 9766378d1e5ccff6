import itertools
import math
import random
import re
from collections import defaultdict

import pytest

from plugatlas.llm import line_templates
from plugatlas.llm.line_templates import (
    documents_without_boilerplate,
    drop_recurring_lines,
)
from tests.llm.made_up import documents, generate_text
from tests.support import rows


def masked_tokens(line: str) -> tuple[str, ...]:
    tokens = [token.decode() for token in line.encode().split()]
    masked = [
        "<value>" if re.search("[0-9@]|://", token) else token for token in tokens
    ]
    return tuple(masked if 3 * masked.count("<value>") <= 2 * len(tokens) else tokens)


def brute_force(
    texts: dict[int, str], keep_first: bool = False, min_documents: int = 3
) -> list[tuple]:
    """Remove boilerplate by comparing each line, token by token, with every combination of lines from other documents."""
    leaves = defaultdict(set)
    for doc_id, text in texts.items():
        for tokens in filter(None, map(masked_tokens, text.split("\n"))):
            leaves[len(tokens), tokens[:2]].add((doc_id, tokens))

    def share_template(*lines):
        num_constant_tokens = sum(len(set(column)) == 1 for column in zip(*lines))
        return num_constant_tokens >= max(
            math.ceil(7 * len(lines[0]) / 10), min(len(lines[0]), 5)
        )

    def is_dropped(doc_id, tokens):
        leaf = leaves[len(tokens), tokens[:2]]
        candidates = [
            (other_id, line)
            for other_id, line in leaf
            if other_id != doc_id and share_template(tokens, line)
        ]
        if len(tokens) > 50 and any(other_id < doc_id for other_id, _ in candidates):
            return True
        return any(
            share_template(tokens, *lines_by_doc.values())
            and not (keep_first and doc_id < min(lines_by_doc))
            for lines_by_doc in map(
                dict, itertools.combinations(candidates, min_documents - 1)
            )
            if len(lines_by_doc) == min_documents - 1
        )

    return [
        (
            doc_id,
            "\n".join(
                line
                for line in text.split("\n")
                if not is_dropped(doc_id, masked_tokens(line))
            ),
        )
        for doc_id, text in sorted(texts.items())
    ]


def replace_tokens(line: str, replacements: dict[int, str]) -> str:
    return " ".join(
        replacements.get(position, token) for position, token in enumerate(line.split())
    )


def clean_texts(spark, texts, **options):
    cleaned = drop_recurring_lines(documents(spark, enumerate(texts)), **options)
    return [text for _, text in rows(cleaned, "doc_id", "text")]


def test_drops_templated_lines_and_preserves_prose(spark):
    bodies = [f"{generate_text(n, 30)}\n\n{generate_text(n + 50, 8)}" for n in range(4)]
    author_topics = [
        ("ann", "soups"),
        ("bob", "bikes"),
        ("cyd", "birds"),
        ("dee", "maps"),
    ]
    texts = [
        f"Page {n} of 17\nPosted by {name} in {topic} on the community board\n{body}\nWrite to {name}@a.example now"
        for n, ((name, topic), body) in enumerate(zip(author_topics, bodies))
    ]
    assert clean_texts(spark, texts) == bodies


def test_keeps_lines_below_min_document_frequency(spark):
    texts = [
        "twice in the corpus\nagain\nagain\nagain\n1 2 3",
        "twice in the corpus\n4 5 6",
        "7 8 9",
    ]
    texts += [f"it was a {word}" for word in ("cat", "dog", "fox")]
    texts += [
        f"{word} is how these lines differ at the start"
        for word in ("this", "that", "such")
    ]
    assert clean_texts(spark, texts) == texts


def test_keep_first_preserves_lines_in_first_document(spark):
    assert clean_texts(spark, ["a b\nc d"] * 4, keep_first=True) == [
        "a b\nc d",
        "",
        "",
        "",
    ]


@pytest.mark.parametrize("keep_first", [False, True])
def test_skewed_leaf_matches_brute_force(spark, keep_first):
    rng = random.Random(2)

    def generate_line():
        return " ".join(
            [
                "same",
                "start",
                *rng.choices(["a", "b", "c", "d", "e", "7"], k=rng.randint(0, 13)),
            ]
        )

    texts = {n: "\n".join(generate_line() for _ in range(4)) for n in range(250)}
    actual = drop_recurring_lines(
        documents(spark, texts.items()).repartition(3), keep_first=keep_first
    )
    assert rows(actual, "doc_id", "text") == brute_force(texts, keep_first)


def test_detects_templates_with_two_distant_wildcards_at_any_length(spark):
    templates = [generate_text(length, length) for length in (26, 32, 45, 61, 100, 700)]
    texts = [
        "\n".join(
            replace_tokens(template, {3: name, template.count(" "): name.upper()})
            for template in templates
        )
        for name in ("ann", "bob", "cyd")
    ]
    assert clean_texts(spark, texts) == ["", "", ""]


def test_wildcards_are_limited_to_30_percent_of_tokens(spark):
    def generate_variants(seed, num_wildcards):
        return [
            replace_tokens(
                generate_text(seed, 40), {2 + 3 * n: name for n in range(num_wildcards)}
            )
            for name in ("ann", "bob", "cyd")
        ]

    assert clean_texts(spark, generate_variants(1, 12) + generate_variants(2, 13)) == [
        "",
        "",
        "",
        *generate_variants(2, 13),
    ]


@pytest.mark.parametrize(("keep_first", "min_documents"), [(False, 3), (True, 4)])
def test_leaves_split_into_blocks_match_brute_force(
    spark, monkeypatch, keep_first, min_documents
):
    monkeypatch.setattr(line_templates, "BLOCK_LINES", 7)
    rng = random.Random(3)

    def generate_line():
        length = rng.choice([12, 26, 70])
        positions = rng.sample(range(2, length), rng.randint(1, length // 3))
        return replace_tokens(
            generate_text(length, length),
            {position: rng.choice(["ann", "bob"]) for position in positions},
        )

    texts = {n: f"{generate_line()}\n{generate_line()}" for n in range(60)}
    actual = drop_recurring_lines(
        documents(spark, texts.items()),
        keep_first=keep_first,
        min_documents=min_documents,
    )
    assert rows(actual, "doc_id", "text") == brute_force(
        texts, keep_first, min_documents
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_long_passage_in_two_documents_is_kept_only_in_first(spark, keep_first):
    passage = generate_text(1, 51)
    short_line = generate_text(2, 50)
    template = generate_text(3, 76)
    unshared_line = generate_text(4, 60)
    first = "\n".join([passage, short_line, template])
    second = "\n".join(
        [
            unshared_line,
            passage,
            short_line,
            replace_tokens(template, {5: "ann", 70: "bob"}),
            unshared_line,
        ]
    )
    assert clean_texts(spark, [first, second], keep_first=keep_first) == [
        first,
        "\n".join([unshared_line, short_line, unshared_line]),
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_documents):
    texts = {doc_id: row["text"] for doc_id, row in sample_documents.items()}
    actual = sorted(documents_without_boilerplate(spark, sample_dir).collect())
    assert [(row.doc_id, row.text) for row in actual] == brute_force(texts)
    assert all(row.n_lines == texts[row.doc_id].count("\n") + 1 for row in actual)
    assert any(row.n_dropped for row in actual)


def test_handles_edge_case_rows_and_empty_input(spark, odd_documents, no_documents):
    assert rows(drop_recurring_lines(odd_documents)) == rows(odd_documents)
    assert not rows(drop_recurring_lines(no_documents))
    corpus = documents(
        spark, [(None, "menu\nx"), (5, "menu\ny"), (5, "menu\ny"), (6, "z\r\nmenu\r")]
    )
    actual = rows(drop_recurring_lines(corpus, keep_first=True), "doc_id", "text")
    assert actual == [(None, "x"), (5, "menu\ny"), (5, "menu\ny"), (6, "z\r")]
