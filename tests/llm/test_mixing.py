import random
from collections import Counter
from math import comb

import pytest

from pitchside.llm.expressions import sample_hypergeometric, permute_index
from pitchside.llm.mixing import (
    cycled_weights,
    mix_sources,
    named_weights,
    split_quotas,
)
from pitchside.llm.queries import source_mix
from tests.compare import rows
from tests.llm.corpus import documents, generate_words, uses_python_udf, table
from tests.settings import MANY_PARTITIONS, changed_settings

# Sources of 100, 15,000, 1,000 and 1,000 words, sorted by code point with nulls last.
SOURCES = ["B"] * 20 + ["a"] * 3000 + ["é"] * 200 + [None] * 200
CORPUS = [
    (n, " ".join(generate_words(n, 3 + n % 2 * 4)), source)
    for n, source in enumerate(SOURCES)
]


def run_mix_sources(docs, **options):
    weights = cycled_weights([3, 1, 2])
    return mix_sources(
        docs, weights, scale=1.5, block_words=16, shard_blocks=20, **options
    )


def test_targets_are_capped_redistributed_and_met_deterministically(spark):
    docs = documents(spark, CORPUS)
    usage_df = run_mix_sources(docs, whole_documents=False).usage()
    assert not uses_python_udf(usage_df)
    assert rows(usage_df.groupBy("source", "source_size", "target").sum("taken")) == [
        ("B", 100, 200.0, 200),
        ("a", 15_000, 21_450.0, 21_450),
        ("é", 1000, 2000.0, 2000),
        (None, 1000, 2000.0, 2000),
    ]
    first_run = rows(usage_df)
    assert all(size <= taken <= 2 * size for _, size, _, _, taken, _, _ in first_run)
    with changed_settings(spark, MANY_PARTITIONS):
        assert (
            rows(run_mix_sources(docs.repartition(7), whole_documents=False).usage())
            == first_run
        )


def test_output_documents_match_planned_usage(spark):
    docs = documents(spark, CORPUS)
    mix = run_mix_sources(docs)
    result = mix.documents()
    assert result.columns == docs.columns
    doc_counts = Counter(rows(result, "doc_id", "text", "source"))
    planned_usage = rows(mix.usage(), "doc_id", "size", "taken")
    assert doc_counts == {CORPUS[n]: taken // size for n, size, taken in planned_usage}
    assert sum(taken for _, _, taken in planned_usage) == pytest.approx(25_650, abs=4)


def compute_capped_targets(sizes, weights, budget):
    """Allocate `budget` by weight, capping at twice each source's size and redistributing the excess."""
    targets, remaining = {}, set(sizes)
    while remaining:
        words_per_weight = (budget - sum(targets.values())) / sum(
            weights[name] for name in remaining
        )
        capped = {
            name
            for name in remaining
            if weights[name] * words_per_weight > 2 * sizes[name]
        }
        targets |= {
            name: min(weights[name] * words_per_weight, 2 * sizes[name])
            for name in capped or remaining
        }
        remaining -= targets.keys()
    return targets


def test_targets_for_50k_sources_match_reference_allocation(spark, tmp_path):
    rng = random.Random(1)
    sizes = {f"{n:05d}.example": int(rng.paretovariate(2) * 25) for n in range(50_000)}
    docs = documents(
        spark, [(n, "w " * sizes[name], name) for n, name in enumerate(sizes)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    weights = {name: [3, 1, 2][n % 3] for n, name in enumerate(sizes)}
    expected = compute_capped_targets(sizes, weights, 1.5 * sum(sizes.values()))
    usage = rows(
        source_mix(spark, str(tmp_path)), "source", "target", "taken", "shards"
    )
    assert {name: target for name, target, _, _ in usage} == pytest.approx(expected)
    assert all(abs(taken - target) <= 0.5 for _, target, taken, _ in usage)
    assert {int(shards.split(",")[0]) for _, _, _, shards in usage} == set(range(49))


def test_permute_index_produces_seeded_permutation(spark):
    def collect_permutation(size, seed):
        permuted_df = spark.range(size).selectExpr(
            "id", permute_index("id", f"{size}L", seed) + " AS to"
        )
        return [position for _, position in rows(permuted_df)]

    assert [sorted(collect_permutation(size, "1")) for size in (1, 37)] == [
        [0],
        list(range(37)),
    ]
    perm_1 = collect_permutation(256, "1")
    perm_2 = collect_permutation(256, "2")
    assert sorted(perm_1) == list(range(256))
    for left, right in ((perm_1, perm_1[1:]), (perm_1, perm_2)):
        assert len({(b - a) % 256 for a, b in zip(left, right)}) > 128


@pytest.mark.parametrize("bundle", [3, 256])
def test_shards_are_balanced_and_each_block_is_assigned_once(
    spark, monkeypatch, bundle
):
    monkeypatch.setattr("pitchside.llm.mixing.SOURCES_PER_BUNDLE", bundle)
    block_counts = [700, 1, 0, 250, 49]
    sources_df = table(
        spark, enumerate(block_counts), source_rank="int32", source_blocks="int64"
    )
    quotas = rows(split_quotas(sources_df, 1000, 13, seed=1))
    assigned_blocks = [
        (source, start + n) for _, source, start, count in quotas for n in range(count)
    ]
    assert sorted(assigned_blocks) == [
        (rank, n) for rank, count in enumerate(block_counts) for n in range(count)
    ]
    shard_sizes = Counter(shard for shard, _, _, count in quotas for _ in range(count))
    assert sorted(shard_sizes) == list(range(77)) and set(shard_sizes.values()) == {
        12,
        13,
    }


def test_samples_follow_hypergeometric_distribution(spark):
    samples_df = spark.range(20_000).selectExpr(
        sample_hypergeometric("20L", "12L", "11L", "id") + " AS k"
    )
    counts = dict(rows(samples_df.groupBy("k").count()))
    assert set(counts) <= set(range(3, 12))
    for k in range(3, 12):
        probability = comb(12, k) * comb(8, 11 - k) / comb(20, 11)
        assert counts.get(k, 0) / 20_000 == pytest.approx(probability, abs=0.01)


def test_handles_edge_cases_named_weights_and_truncation(spark):
    long_doc_words = generate_words(1, 20_000)
    edge_cases = [
        *[(1, "a b", "x")] * 2,
        (None, None, "x"),
        (2, " ", "empty"),
        (3, "c", "unwanted"),
    ]
    docs = documents(spark, [*edge_cases, (None, "\n".join(long_doc_words), None)])
    weights = named_weights({"x": 1, "empty": 5, None: 1})
    mix = mix_sources(docs, weights, scale=0.2, whole_documents=False)
    assert rows(mix.usage(), "doc_id", "size", "target", "taken") == [
        (1, 2, 8.0, 4),
        (1, 2, 8.0, 4),
        (2, 0, 0.0, 0),
        (3, 1, 0.0, 0),
        (None, 0, 8.0, 0),
        (None, 20_000, 3993.0, 3993),
    ]
    assert rows(mix.documents("shard"), "doc_id", "text", "shard") == [
        *[(1, "a b", 0)] * 4,
        (None, "\n".join(long_doc_words[:3993]) + "\n", 0),
    ]


def test_empty_input(spark):
    mix = run_mix_sources(documents(spark, []))
    assert rows(mix.usage()) == rows(mix.documents()) == []
