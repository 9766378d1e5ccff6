"""Tests for secret scanning. All keys, passwords and hosts in this file are fake."""

import hashlib
import random
import re

from plugatlas.llm.secret_scan import document_secrets, scan_secrets, summarise_findings
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, documents
from tests.support import rows

FAKE_ACCESS_KEY = "AKIA" + "TEST" * 4
FAKE_SECRET = "MadeUp0/" * 5
STRONG_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def brute_force(text):
    spans = sorted(
        (match.start(), priority, match.end(), kind)
        for priority, (kind, pattern, group, min_length) in enumerate(STRONG_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, end, kind in spans]


def assert_matches_brute_force(result_df, texts):
    actual = result_df.collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        spans = brute_force(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind, *_ in STRONG_PATTERNS] == [
            sum(kind in span for span in spans) for kind, *_ in STRONG_PATTERNS
        ]
        assert [
            span for span in row.spans.split(",") if re.match("assign|access|hex", span)
        ] == spans


def findings(spark, texts, **options):
    scanned = (
        scan_secrets(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in row.findings]
        for text, row in zip(texts, scanned)
    ]


def test_strong_spans_match_brute_force_on_random_fragments(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "é",
    ]
    fragments += [
        "abc",
        "AKIA",
        FAKE_ACCESS_KEY,
        "0123456789ab",
        "user=",
        "://",
        "@",
        "\n\n",
        FAKE_SECRET,
    ]
    rng = random.Random(1)
    texts = {
        n: "".join(rng.choices(fragments, k=rng.randint(0, 80))) for n in range(600)
    }
    texts[600] = "token=token: abcdefgh"
    assert_matches_brute_force(
        summarise_findings(scan_secrets(documents(spark, texts.items()))), texts
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_documents):
    texts = {doc_id: row["text"] for doc_id, row in sample_documents.items()}
    assert any(map(brute_force, texts.values()))
    assert_matches_brute_force(document_secrets(spark, sample_dir), texts)


def test_assignment_summary_span_starts_at_key_name(spark):
    key = "0123456789ab" * 2
    scanned_df = scan_secrets(
        documents(
            spark,
            [
                (1, f'😀 token = "{key}" user=ann'),
                (2, f"{FAKE_ACCESS_KEY} host=token:abcdef"),
            ],
        )
    )
    base_spans = ["assign:2:35,hex:11:35", "access:0:20,assign:26:38"]
    assert rows(summarise_findings(scanned_df), "doc_id", "base_sha256", "spans") == [
        (
            1,
            hashlib.sha256(base_spans[0].encode()).hexdigest(),
            f"{base_spans[0]},user:42:45",
        ),
        (
            2,
            hashlib.sha256(base_spans[1].encode()).hexdigest(),
            f"{base_spans[1]},endpoint:26:31",
        ),
    ]


def test_weak_matches_require_complementary_match_in_scope(spark):
    cases = {
        "user=ann host=db.example:5432": [],
        "password=abc": [],
        FAKE_SECRET: [],
        f"https://files.example {FAKE_SECRET}": [],
        "user=ann\n\npassword=abc": [],
        "user=ann\n[other]\npassword=abc": [],
        "user=ann\npassword=abc\nhost=db.test:5432": [
            ("user", "ann"),
            ("short", "abc"),
            ("endpoint", "db.test:5432"),
        ],
        f"{FAKE_ACCESS_KEY} and {FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_SECRET),
        ],
        "😀 mysql://ann:pw!@db.example/x": [
            ("user", "ann"),
            ("inline", "pw!"),
            ("endpoint", "db.example"),
        ],
        "endpoint=https://api.example/v1 token=abcdef": [
            ("endpoint", "api.example"),
            ("assign", "abcdef"),
        ],
    }
    assert findings(spark, list(cases)) == list(cases.values())


def test_pwd_value_is_weak_secret_regardless_of_length(spark):
    user, host = ("user", "ann"), ("endpoint", "db")
    cases = {
        "user=ann pwd=abc host=db": [user, ("short", "abc"), host],
        "user=ann pwd=hunter2pass host=db": [user, ("short", "hunter2pass"), host],
        f"user=ann PWD: '{'z' * 90}' host=db": [user, ("short", "z" * 90), host],
        "pwd=hunter2pass": [],
        "user=ann passwd=abcde host=db": [user, ("short", "abcde"), host],
        "user=ann passwd=abcdef host=db": [user, ("assign", "abcdef"), host],
        "user=ann password=hunter2pass host=db": [
            user,
            ("assign", "hunter2pass"),
            host,
        ],
    }
    assert findings(spark, list(cases)) == list(cases.values())


def test_max_link_distance_is_exact_at_any_offset(spark):
    cases = [(offset, gap) for offset in range(0, 45, 4) for gap in (20, 21)]
    texts = [
        " " * offset + "user=ann" + " " * (gap - len("pwd=")) + "pwd=abc"
        for offset, gap in cases
    ]
    assert [bool(matches) for matches in findings(spark, texts, reach=20)] == [
        gap == 20 for _, gap in cases
    ]


def test_links_each_credential_separately_in_large_dump(spark):
    line = "user=ann pwd=abc" + " " * 20 + "\n"
    [row] = scan_secrets(documents(spark, [(1, line * 10_000)])).collect()
    assert [span.secret_start for span in row.findings] == [
        n // 2 * len(line) + 13 for n in range(20_000)
    ]


def test_handles_edge_cases_and_empty_input(spark, odd_documents, no_documents):
    assert rows(summarise_findings(scan_secrets(odd_documents)), "n_hex", "spans") == [
        (0, "")
    ] * len(EDGE_CASE_DOCUMENTS)
    assert not rows(scan_secrets(no_documents))
    duplicates_df = documents(
        spark,
        [
            (None, FAKE_ACCESS_KEY),
            (1, FAKE_ACCESS_KEY),
            (1, FAKE_ACCESS_KEY),
            (1, " " + FAKE_ACCESS_KEY),
        ],
    )
    spans = [
        (None, "access:0:20"),
        (1, "access:0:20"),
        (1, "access:0:20"),
        (1, "access:1:21"),
    ]
    assert (
        rows(summarise_findings(scan_secrets(duplicates_df)), "doc_id", "spans")
        == spans
    )
