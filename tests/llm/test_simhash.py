import random
from collections import Counter
from itertools import permutations

import pytest
import xxhash

from pitchside.llm.simhash import (
    compute_fingerprints,
    cluster_fingerprints,
    table_masks,
)
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    apply_word_edits,
    generate_words,
    table,
)


def brute_force(text):
    bit_weights = [0] * 64
    for word, count in Counter((text or "").lower().encode().split()).items():
        weight = min(len(word), 16) * count.bit_length()
        word_hash = xxhash.xxh3_64_intdigest(word)
        for bit in range(64):
            bit_weights[bit] += weight if word_hash >> bit & 1 else -weight
    return sum(1 << bit for bit, total in enumerate(bit_weights) if total > 0)


def flip_random_bits(value, rng, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def test_fingerprints_match_brute_force_and_preserve_similarity(spark):
    base_words = generate_words(1, 400)
    texts = [
        apply_word_edits(base_words, 1, 0),
        apply_word_edits(base_words, 1, 4),
        apply_word_edits(generate_words(2, 20_000), 1, 0),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, [*enumerate(texts), (None, texts[0])])
    actual = [value % 2**64 for _, value in rows(compute_fingerprints(docs_df))]
    assert actual == [*map(brute_force, texts), actual[0]]
    assert (
        (actual[0] ^ actual[1]).bit_count()
        < 8
        < 20
        < (actual[0] ^ actual[2]).bit_count()
    )


def test_clusters_match_brute_force_with_small_tiles(spark, many_partitions):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(30)]
    values = [
        flip_random_bits(centres[n % 30 * (n % 3 > 0)], rng, n % 5) for n in range(400)
    ]
    pairs = permutations(range(400), 2)
    edges = [
        (src, dst) for src, dst in pairs if (values[src] ^ values[dst]).bit_count() <= 3
    ]
    degrees = Counter(src for src, _ in edges)
    fingerprints_df = table(
        spark, enumerate(v - 2**63 for v in values), doc_id="int64", fingerprint="int64"
    )
    assert rows(
        cluster_fingerprints(fingerprints_df, 3, tile_size=16),
        "doc_id",
        "n_links",
        "class_id",
    ) == [
        (n, degrees[n], cluster_id)
        for n, cluster_id in find_connected_components(range(400), edges).items()
    ]


@pytest.mark.parametrize("key_blocks", [1, 2, 3, 4])
def test_fingerprints_within_hamming_radius_share_a_key_for_any_key_width(key_blocks):
    rng = random.Random(3)
    for radius in (0, 1, 3, 6):
        masks = table_masks(radius, key_blocks)
        for difference in (flip_random_bits(0, rng, radius) for _ in range(200)):
            assert any(difference & mask == 0 for mask in masks)


def test_handles_nulls_duplicates_and_empty_input(spark):
    records = [(1, None), (1, None), (None, 1), (2, -1)]
    clusters_df = cluster_fingerprints(
        table(spark, records, doc_id="int64", fingerprint="int64")
    )
    assert rows(clusters_df) == [
        (1, 0, 2, 1),
        (1, 0, 2, 1),
        (2, -1, 0, 2),
        (None, 1, 2, 1),
    ]
    assert rows(cluster_fingerprints(compute_fingerprints(documents(spark, [])))) == []
