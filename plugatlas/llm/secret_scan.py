"""Detect credentials in text by linking their components, using only Spark expressions.

A credential has up to three components: an identifier, a secret and an endpoint. High-confidence patterns are
reported on their own. Common ones, such as a username or host, are reported only when an interval join finds a
complementary component nearby in the same scope. A blank line, ``[section]`` or ``---`` starts a new scope.

The texts are scanned once. Only match positions are materialized and shuffled, never the matched text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_sort,
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_like,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from plugatlas.llm.corpus import read_table, text_or_empty
from plugatlas.storage.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"


@dataclass(frozen=True)
class DetectionRule:
    """A regex detection rule. Its single capturing group is the span, and must end where the match ends."""

    name: str
    role: str
    pattern: str
    min_length: int = 1
    # Whether a match is reported even when it is not linked to another.
    strong: bool = False
    # For secret rules: the roles that a match can be linked to.
    partners: tuple[str, ...] = (IDENTIFIER, ENDPOINT)


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]"
_SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key)"
_USER_NAME = r"(?i:user(?:_?name|_?id)?|login|(?:client|account|app|key)_?id)"
_HOST_NAME = r"(?i:host(?:_?name)?|server|endpoint)"
_URL_PART = r"[^\s:/@]++"
_BASE64 = r"[A-Za-z0-9+/]"
# Require an uppercase letter, a lowercase letter and a digit in the base64 run starting here.
_MIXED_CHARS_LOOKAHEAD = rf"(?={_BASE64}*[A-Z])(?={_BASE64}*[a-z])(?={_BASE64}*[0-9])"

# Rule order breaks ties between spans with the same start offset.
DETECTION_RULES = (
    DetectionRule(
        "assign",
        SECRET,
        rf"{_SECRET_NAME}{_ASSIGNMENT}({_VALUE}+)",
        min_length=6,
        strong=True,
    ),
    DetectionRule("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})", strong=True),
    DetectionRule("hex", SECRET, r"([0-9a-f]{24,})", strong=True),
    # Cases not covered by "assign": any value of "pwd", and short values of "password" or "passwd".
    DetectionRule(
        "short",
        SECRET,
        rf"(?:(?i:pwd){_ASSIGNMENT}|(?i:passw(?:or)?d){_ASSIGNMENT}(?!{_VALUE}{{6}}))({_VALUE}+)",
    ),
    DetectionRule("inline", SECRET, rf"://{_URL_PART}:({_URL_PART})(?=@)"),
    DetectionRule(
        "opaque",
        SECRET,
        rf"(?<!{_BASE64})(?={_BASE64}{{32}}){_MIXED_CHARS_LOOKAHEAD}({_BASE64}++=*)",
        partners=(IDENTIFIER,),
    ),
    DetectionRule(
        "user",
        IDENTIFIER,
        rf"(?:{_USER_NAME}{_ASSIGNMENT}|://(?={_URL_PART}:{_URL_PART}@))([A-Za-z0-9_.@-]+)",
    ),
    DetectionRule(
        "endpoint",
        ENDPOINT,
        rf"(?:{_HOST_NAME}{_ASSIGNMENT}(?![a-z]++://)|://(?:[^\s/@]++@)?)([A-Za-z0-9.-]+(?::[0-9]+)?)",
    ),
    DetectionRule("boundary", BOUNDARY, r"(\n)(?=[\x20\t\r]*+(?:\n|\[|---))"),
)
STRONG_RULE_NAMES = tuple(rule.name for rule in DETECTION_RULES if rule.strong)

_FINDINGS_SCHEMA = "array<struct<kind:string,role:string,start:bigint,end:bigint,secret_start:bigint,match_start:bigint>>"


def scan_secrets(documents: DataFrame, reach: int = 200) -> DataFrame:
    """Return one row per input row, with its ``doc_id`` and its ``findings`` sorted by position.

    Each finding has ``kind``, ``role``, ``start`` and ``end`` (code-point offsets, end exclusive). Two matches are
    linked if they share a scope, do not overlap and are at most ``reach`` characters apart. For a linked match,
    ``secret_start`` is the start of the nearest secret, so the components of one credential share that value.
    ``match_start`` is the start of the full match: in ``token=abcdef`` it points to the key, ``start`` to the value.

    Null or empty text has no findings. Rows with null or duplicate ids are scanned independently.
    """
    scanned = materialize(_with_matches(documents))
    matches = _locate_matches(scanned.filter(size("matches") > 0))
    with_links = matches.join(
        _link_nearby_matches(matches, reach), ["row_no", "kind_no", "start"], "left"
    )
    should_report = (
        col("kind").isin(*STRONG_RULE_NAMES) | col("secret_start").isNotNull()
    )
    finding = struct(
        "kind", "role", "start", "end", "secret_start", "match_start"
    ).alias("finding")
    sorted_findings = array_sort(
        collect_list(when(should_report, struct("start", "kind_no", finding)))
    )
    matched = (
        with_links.groupBy("row_no", "doc_id")
        .agg(sorted_findings["finding"].alias("findings"))
        .drop("row_no")
    )
    unmatched = scanned.filter(size("matches") == 0).select(
        "doc_id", array().cast(_FINDINGS_SCHEMA).alias("findings")
    )
    return unmatched.unionByName(matched)


def _with_matches(documents: DataFrame) -> DataFrame:
    """Return each row's matches. Strong and secret rules run first; the rest run only where one of them matched."""
    row_no = monotonically_increasing_id()
    numbered = documents.select(
        row_no.alias("row_no"), "doc_id", text_or_empty().alias("text")
    )
    primary_rules = [
        rule for rule in DETECTION_RULES if rule.strong or rule.role == SECRET
    ]
    with_primary_matches = numbered.withColumn(
        "matches", concat(*map(_extract_matches, primary_rules))
    )
    all_matches = concat(
        "matches",
        *(
            _extract_matches(rule)
            for rule in DETECTION_RULES
            if rule not in primary_rules
        ),
    )
    matches = when(size("matches") > 0, all_matches).otherwise(col("matches"))
    return with_primary_matches.select("row_no", "doc_id", matches.alias("matches"))


def _extract_matches(kind: DetectionRule) -> Column:
    """Return each leftmost match's end offset relative to the previous match's end, its length and its span length."""
    pattern = lit(kind.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, 1).alias("span"),
    )

    def to_match_struct(segment: Column, match_no: Column) -> Column:
        return struct(
            lit(DETECTION_RULES.index(kind)).alias("kind_no"),
            match_no.alias("match_no"),
            (length(segment["gap"]) + length(segment["whole"])).alias("advance"),
            length(segment["whole"]).alias("match_length"),
            length(segment["span"]).alias("length"),
        )

    matches = transform(
        F.filter(segments, lambda segment: segment["whole"].isNotNull()),
        to_match_struct,
    )
    return when(regexp_like("text", pattern), matches).otherwise(array())


def _lookup_rule_attribute(attribute: str) -> Column:
    values = (getattr(rule, attribute) for rule in DETECTION_RULES)
    return lit(
        [list(value) if isinstance(value, tuple) else value for value in values]
    )[col("kind_no")]


def _locate_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per match, with its offsets and scope. Spans below ``min_length`` get a null kind and role."""
    matches = scanned.repartition("row_no").select(
        "row_no", "doc_id", inline("matches")
    )
    rule_window = Window.partitionBy("row_no", "kind_no").orderBy("match_no")
    with_end = matches.withColumn("end", F.sum("advance").over(rule_window))
    meets_min_length = col("length") >= _lookup_rule_attribute("min_length")
    annotated = with_end.withColumns(
        {
            "start": col("end") - col("length"),
            "match_start": col("end") - col("match_length"),
            "kind": when(meets_min_length, _lookup_rule_attribute("name")),
            "role": when(meets_min_length, _lookup_rule_attribute("role")),
        }
    )
    boundary_count = count_if(col("role") == BOUNDARY).over(
        Window.partitionBy("row_no").orderBy("start")
    )
    return annotated.withColumn("scope", boundary_count)


def _link_nearby_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Return the linked matches. Joining on bins of ``reach`` characters limits comparisons to nearby matches."""

    def explode_bins(df: DataFrame, alias: str, margin: int) -> DataFrame:
        first_bin, last_bin = (
            floor(bound / max(reach, 1))
            for bound in (col("start") - margin, col("end") + margin)
        )
        match = struct(
            "kind_no",
            "start",
            "end",
            "role",
            _lookup_rule_attribute("partners").alias("partners"),
        )
        return df.select(
            "row_no",
            "scope",
            explode(sequence(first_bin, last_bin)).alias("stretch"),
            match.alias(alias),
        )

    secrets = explode_bins(matches.filter(col("role") == SECRET), "secret", reach)
    non_secrets = explode_bins(
        matches.filter(col("role").isin(IDENTIFIER, ENDPOINT)), "other", 0
    )
    gap = greatest(
        col("other.start") - col("secret.end"), col("secret.start") - col("other.end")
    )
    candidate_pairs = secrets.join(non_secrets, ["row_no", "scope", "stretch"]).filter(
        gap.between(0, reach)
    )
    links = candidate_pairs.filter(array_contains("secret.partners", col("other.role")))
    distance_key = struct(
        gap.alias("gap"), col("secret.start").alias("secret_start")
    ).alias("closeness")
    linked = links.select("row_no", distance_key, inline(array("secret", "other")))
    return linked.groupBy("row_no", "kind_no", "start").agg(
        F.min("closeness")["secret_start"].alias("secret_start")
    )


def summarise_findings(scanned: DataFrame) -> DataFrame:
    """Return each document's finding count per strong rule, a digest of those spans, and all spans as a string.

    For strong rules the span is the full match, so an assignment's span includes the key.
    """

    def filter_by_kind(*names: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*names))

    def to_span(finding: Column) -> Column:
        start = when(
            finding["kind"].isin(*STRONG_RULE_NAMES), finding["match_start"]
        ).otherwise(finding["start"])
        kind_no = array_position(
            lit([rule.name for rule in DETECTION_RULES]), finding["kind"]
        )
        text = concat_ws(":", finding["kind"], start, finding["end"])
        return struct(
            start.alias("start"), kind_no.alias("kind_no"), text.alias("text")
        )

    def format_spans(findings: Column) -> Column:
        return array_join(array_sort(transform(findings, to_span))["text"], ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in STRONG_RULE_NAMES
        ),
        sha2(format_spans(filter_by_kind(*STRONG_RULE_NAMES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials and credential components found in each document."""
    return summarise_findings(scan_secrets(read_table(spark, data_dir, "documents")))
