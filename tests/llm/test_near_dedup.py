from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pyarrow.parquet as pq
import pytest

from pitchside.llm.arrays import splitmix64
from pitchside.llm.near_dedup import (
    WeightedMinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from pitchside.llm.queries import near_copy_classes
from pitchside.llm.weighted_shingles import WeightedMinHashSampler
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    apply_word_edits,
    generate_words,
)


def brute_force_clusters(texts):
    tokenized = [(text or "").lower().encode().split() for text in texts]
    term_freqs = [
        Counter(tuple(w[n : n + 5]) for n in range(max(1, len(w) - 4)))
        for w in tokenized
    ]
    doc_freqs = Counter(shingle for tf in term_freqs for shingle in tf)
    idf = {
        shingle: 1 + log((1 + len(texts)) / (1 + n)) for shingle, n in doc_freqs.items()
    }
    vectors = [
        Counter({s: (1 + log(n)) * idf[s] for s, n in tf.items()}) for tf in term_freqs
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(vectors), 2)
        if not a.keys().isdisjoint(b)
        and (
            (a & b).total() >= 0.8 * (a | b).total() or 5 * len(a & b) >= 4 * len(a | b)
        )
    ]
    return find_connected_components(range(len(texts)), edges)


def test_clusters_match_brute_force_with_small_tiles(spark, many_partitions):
    texts = [apply_word_edits(generate_words(n % 8, 150), n, n % 4) for n in range(80)]
    # These sliding windows overlap, so buckets contain members that do not match their pivot.
    words = generate_words(50, 700)
    texts += [
        " ".join(words[start : start + 120]) for start in np.cumsum([3, 12, 7, 14] * 15)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *(apply_word_edits(generate_words(60, 20_000), n, 30) for n in range(2)),
        texts[0].upper(),
    ]
    texts += [
        apply_word_edits(generate_words(n, 100), n, 0) + " spam" * 5000
        for n in (70, 71)
    ]
    method = WeightedMinHash(block_bytes=20_000, probes_per_tile=2, targets_per_tile=3)
    expected = brute_force_clusters(texts)
    cluster_sizes = Counter(expected.values())
    assert 20 < len(cluster_sizes) < 100 and cluster_sizes[len(texts) - 1] == 1
    assert rows(find_near_duplicates(documents(spark, enumerate(texts)), method)) == [
        (n, cluster_id, cluster_sizes[cluster_id], n == cluster_id)
        for n, cluster_id in expected.items()
    ]


def test_sample_document_clusters_match_brute_force(spark, data_root):
    docs = (
        pq.read_table(data_root / "sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    ids = docs["doc_id"]
    expected = brute_force_clusters(docs["text"])
    clusters_df = near_copy_classes(spark, str(data_root / "sf0.001"))
    assert rows(clusters_df, "doc_id", "class_id") == [
        (ids[n], ids[root]) for n, root in expected.items()
    ]


def test_weighted_minhash_collision_rate_matches_weighted_jaccard_similarity():
    shingles = splitmix64(np.arange(300, dtype=np.uint64))
    weights_a, weights_b = (
        np.random.default_rng(1).uniform(0.2, 9, (2, 300)).astype(np.float32)
    )
    union = np.maximum(weights_a, weights_b)[50:].sum() + weights_a[:50].sum()
    similarity = np.minimum(weights_a, weights_b)[50:].sum() / union
    sampler = WeightedMinHashSampler(bands=8000, rows=1)
    collisions = sampler.band_keys(shingles, weights_a) == sampler.band_keys(
        shingles[50:], weights_b[50:]
    )
    assert collisions.mean() == pytest.approx(similarity, abs=0.02)


def test_unweighted_minhash_collision_rate_matches_jaccard_similarity():
    shingles = splitmix64(np.arange(300, dtype=np.uint64))
    sampler = WeightedMinHashSampler(bands=8000, rows=1)
    collisions = sampler.plain_band_keys(shingles[:280]) == sampler.plain_band_keys(
        shingles[40:]
    )
    assert collisions.mean() == pytest.approx(0.8, abs=0.02)


def test_finds_near_duplicates_of_heavily_duplicated_text(spark):
    words_a = generate_words(1, 80)
    words_b = generate_words(2, 80)
    texts = [" ".join(words_a), *(apply_word_edits(words_a, n, 1) for n in range(199))]
    texts += [
        *[" ".join(words_b)] * 195,
        *(apply_word_edits(words_b, n, 1) for n in range(5)),
    ]
    clusters_df = find_near_duplicates(documents(spark, enumerate(texts)))
    assert rows(clusters_df, "doc_id", "class_id") == [
        (n, n // 200 * 200) for n in range(400)
    ]


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    base_words = generate_words(1, 300)
    other_text = " ".join(generate_words(2, 300))
    near_duplicates = [(n, apply_word_edits(base_words, n, 1)) for n in range(10, 300)]
    docs_df = documents(
        spark,
        [
            *near_duplicates,
            (1, other_text),
            (1, other_text),
            (1, "a"),
            (None, "A"),
            (None, "b"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert set(rows(deduplicated_df, "doc_id", "text")) == {
        (1, "a"),
        (1, other_text),
        near_duplicates[0],
        (None, "b"),
    }
    assert deduplicated_df.count() == 4


def test_handles_empty_input(spark):
    assert rows(drop_near_duplicates(documents(spark, []))) == []
