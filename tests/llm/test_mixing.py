import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from plugatlas.llm import mixing
from plugatlas.llm.splitting_tree import sample_hypergeometric, split_quotas
from plugatlas.llm.weighted_cuts import find_weighted_splits
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import rows


def expected_targets(sizes: dict) -> dict:
    """Compute each source's target size by iteratively redistributing the excess from capped sources."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: n % 3 + 1 for n, source in enumerate(sorted_sources)
    }, {}
    while weights:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if size_per_weight * weights[source] > 3 * sizes[source]
        }
        targets |= capped or {
            source: size_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_meets_targets(report):
    rows_by_source = defaultdict(list)
    for row in report:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        source_rows, size_by_doc_id = rows_by_source[source], Counter()
        for row in source_rows:
            size_by_doc_id[row.doc_id] += row.size
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken == row.size * row.copies and row.copies <= 3
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(size_by_doc_id.values()) / 2 + 1e-6
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


def test_splits_where_cumulative_weight_is_closest_to_target(spark):
    weights = [(0, 4), (3, 2), (3, 2), (10, 0), (11, 6), (25, 2)]
    targets = {
        "below": -5.0,
        "near start": 1.9,
        "tie": 6.0,
        "inside": 10.0,
        "past half": 11.5,
        "beyond": 99.0,
    }
    points = [
        (group, position, weight, target, 10)
        for group, target in targets.items()
        for position, weight in weights
    ]
    df = spark.createDataFrame(
        [*points, ("weightless", 1, 0, 1.0, 1)],
        "group position weight goal step".split(),
    )
    splits = dict(rows(find_weighted_splits(df), "group", "cut"))
    assert splits == {
        "below": 0,
        "near start": 0,
        "tie": 4,
        "inside": 11,
        "past half": 12,
        "beyond": 26,
    }


@pytest.mark.parametrize(
    ("population", "marked", "draws"),
    [(30, 12, 21), (9, 9, 4), (8, 3, 0), (4000, 900, 2000)],
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    trials = 4000
    sample = sample_hypergeometric(
        *(lit(n).cast("long") for n in (population, marked, draws)), col("id")
    )
    observed_counts = Counter(
        value for (value,) in spark.range(trials).select(sample).collect()
    )
    empirical_cdf = exact_cdf = 0.0
    for value in range(marked + 1):
        combinations = (
            math.comb(marked, value) * math.comb(population - marked, draws - value)
            if value <= draws
            else 0
        )
        empirical_cdf = empirical_cdf + observed_counts[value] / trials
        exact_cdf = exact_cdf + combinations / math.comb(population, draws)
        assert abs(empirical_cdf - exact_cdf) < 0.03 and (
            combinations or not observed_counts[value]
        )


@pytest.mark.parametrize("shards", [1, 7, 300])
def test_split_quotas_assigns_each_block_once_and_balances_shards(spark, shards):
    quotas = {1: 1000, 2: 1, 3: 0, 4: 337}
    runs = split_quotas(
        spark.createDataFrame(quotas.items(), "source_no int, quota long"),
        shards,
        seed=5,
    ).collect()
    assignments = [
        (run.source_no, run.first + n, run.shard)
        for run in runs
        for n in range(run.blocks)
    ]
    assert sorted(block[:2] for block in assignments) == [
        (source, n) for source in quotas for n in range(quotas[source])
    ]
    shard_sizes = Counter(shard for *_, shard in assignments)
    assert (
        set(shard_sizes) == set(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_sample_corpus_meets_targets(spark, sample_dir, sample_documents):
    report = mixing.source_mixture(spark, sample_dir).collect()
    sizes = {
        doc_id: len(row["text"].encode().split())
        for doc_id, row in sample_documents.items()
    }
    assert sorted((row.doc_id, row.size) for row in report) == sorted(sizes.items())
    assert_meets_targets(report)


def test_downsamples_hot_source_and_caps_small_sources_regardless_of_partitioning(
    spark,
):
    sources = ["hot"] * 900 + ["b"] * 200 + ["c"] * 9 + ["d"] * 60 + [None] * 120
    corpus = documents(
        spark,
        [
            (n, generate_text(n, 5 + n % 20), "en", source)
            for n, source in enumerate(sources)
        ],
    )
    partitionings = (corpus, corpus.repartition(5))
    plans = [
        mixing.plan_mixture(df, mixing.cyclic_weights(df), min_shards=8)
        for df in partitionings
    ]
    report = plans[0].report().collect()
    assert_meets_targets(report)
    mixtures = [
        rows(plan.draw(corpus), "shard", "row.source", "row.doc_id", "pass_no")
        for plan in plans
    ]
    assert mixtures[0] == mixtures[1]
    assert sorted(row[2:] for row in mixtures[0]) == sorted(
        (row.doc_id, n) for row in report for n in range(row.copies)
    )
    assert {shard for shard, source, *_ in mixtures[0] if source == "hot"} == set(
        range(8)
    )
    assert (
        max(Counter(shard for shard, *_ in mixtures[0]).values())
        < 1.3 * len(mixtures[0]) / 8
    )


def test_partition_count_scales_with_mixture_size_with_one_shard_per_partition(spark):
    corpus = documents(
        spark, [(n, generate_text(n, 10), "en", f"s{n % 2}") for n in range(2000)]
    )
    plan = mixing.plan_mixture(
        corpus, mixing.cyclic_weights(corpus), shard_words=1001, min_shards=1
    )
    shard_partitions = (
        plan.draw(corpus).select("shard", spark_partition_id()).distinct()
    )
    assert rows(shard_partitions) == [(shard, shard) for shard in range(20)]


def test_handles_edge_case_rows(odd_documents):
    plan = mixing.plan_mixture(
        odd_documents, mixing.cyclic_weights(odd_documents), min_shards=2
    )
    report = plan.report().collect()
    mixture = plan.draw(odd_documents).select("row.*")
    assert len(report) == len(EDGE_CASE_DOCUMENTS)
    assert_meets_targets(report)
    assert mixture.columns == odd_documents.columns and set(rows(mixture)) <= set(
        rows(odd_documents)
    )
    assert mixture.count() == sum(row.copies for row in report)


def test_excludes_sources_without_weight_or_words(spark, no_documents):
    corpus = documents(
        spark,
        [
            (1, "a b", "en", "x"),
            (2, "c d", "en", "y"),
            (3, "", "en", "z"),
            (4, "e f", "en", "w"),
        ],
    )
    weights = spark.createDataFrame(
        [("x", 1), ("y", 0), ("z", 5), ("absent", 2)], "source string, weight int"
    )
    assert (
        rows(mixing.mix_sources(corpus, weights, min_shards=2), "doc_id") == [(1,)] * 3
    )
    assert not rows(mixing.mix_sources(no_documents, weights, min_shards=2))


def test_raises_on_too_many_sources(odd_documents, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="sources"):
        mixing.cyclic_weights(odd_documents)
