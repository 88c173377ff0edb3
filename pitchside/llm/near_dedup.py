"""Near-duplicate detection by weighted MinHash."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
)

from pitchside.core.graphs import connected_components
from pitchside.core.ordering import first_per_key
from pitchside.core.scratch import checkpointed
from pitchside.core.skew import join_summary
from pitchside.llm.arrays import sizes_to_offsets, objects, splitmix64
from pitchside.llm.blocks import BLOCK_BYTES
from pitchside.llm.steps import Stage, filter_kept_rows, scratch
from pitchside.llm.weighted_shingles import (
    WeightedMinHashSampler,
    can_reach_threshold,
    build_shingle_profiles,
)

_FLOAT_TOLERANCE = 1e-9
_SIZE_COLUMNS = ("own", "shared", "n_own", "n_shared")


@dataclass(frozen=True)
class WeightedMinHash:
    """Similarity and locality-sensitive hashing (LSH) settings.

    A pair with similarity `s` shares a band with probability `1 - (1 - s ** rows) ** bands`. With
    the defaults, the false negative rate is 3 per million pairs at the threshold and lower above
    it. The last three settings only control task size and never affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    block_bytes: int = BLOCK_BYTES
    probes_per_tile: int = 128
    targets_per_tile: int = 2048


def find_near_duplicates(
    docs: DataFrame, config: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `class_id`, `class_size` and a `kept` flag.

    Two documents are linked if they share an LSH band and the Jaccard similarity of their shingles,
    either TF-IDF weighted or unweighted, reaches the threshold. TF-IDF discounts differing
    boilerplate, but the more often a text is duplicated, the less it weighs relative to an edit.
    Unweighted similarity links such duplicates at any frequency. Each weighting has its own bands.

    Each connected component is a cluster. Its `class_id` is its smallest `doc_id`, and that
    document is kept.

    Case and whitespace are normalized. A text shorter than a shingle counts as one shingle, so all
    null and blank texts form one cluster. Null ids sort last. Rows with the same id and text
    produce one output row, but all count toward `class_size`. Empty input produces empty output.

    Pairs within a bucket are never materialized. Each member is first compared with the bucket's
    pivot, its most representative member, which resolves groups of duplicates in linear time.
    Members left outside the bucket's largest cluster are then compared with all others, in tiles,
    so no link is missed.
    """
    clusters = _cluster_documents(docs.select("doc_id", "text"), config)
    return clusters.selectExpr("key.doc_id", "class_id", "class_size", "kept")


def drop_near_duplicates(
    docs: DataFrame, config: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by `find_near_duplicates`."""
    return filter_kept_rows(docs, _cluster_documents(docs, config))


def _cluster_documents(docs: DataFrame, config: WeightedMinHash) -> DataFrame:
    threshold = config.threshold - _FLOAT_TOLERANCE
    with scratch(docs.sparkSession) as stage:
        unstaged_profiles = build_shingle_profiles(
            docs, config.shingle_words, threshold, config.block_bytes
        )
        profiles = stage(unstaged_profiles)
        candidates = profiles.filter("content IS NOT NULL")
        distinct_profiles = candidates.drop("key", "copies").dropDuplicates(["content"])
        nodes = stage(_with_lsh_buckets(distinct_profiles, config))
        labels = _labels(nodes, config, threshold, stage)
        members = stage(
            candidates.join(labels, "content").select("key", "copies", "label")
        )
        clusters = members.groupBy("label").agg(
            F.min("key").alias("first"), F.sum("copies").alias("class_size")
        )
        singletons = profiles.filter("content IS NULL").select(
            "key", "copies", "key", "copies"
        )
        assignments = (
            join_summary(members, clusters, ["label"]).drop("label").union(singletons)
        )
        return checkpointed(
            assignments.selectExpr(
                "key",
                "copies",
                "first.doc_id AS class_id",
                "class_size",
                "key = first AS kept",
            )
        )


def _with_lsh_buckets(profiles: DataFrame, config: WeightedMinHash) -> DataFrame:
    """Add a unique `node` id and the LSH `buckets` to each distinct profile."""
    sampler = WeightedMinHashSampler(config.bands, config.rows)
    threshold = config.threshold - _FLOAT_TOLERANCE

    def hash_weighted(
        content: bytes, unique_weight: float, shingles: bytes, weights: bytes
    ) -> np.ndarray:
        # Shingles unique to this document never match, so they can be collapsed into one.
        if unique_weight:
            shingles = shingles + content[:8]
            weights = weights + np.float32(unique_weight).tobytes()
        profile = np.frombuffer(shingles, np.uint64), np.frombuffer(weights, np.float32)
        return sampler.band_keys(*profile)

    def hash_unweighted(content: bytes, num_unique: int, shingles: bytes) -> np.ndarray:
        unique_shingles = splitmix64(
            np.frombuffer(content[:8], np.uint64)
            + np.arange(num_unique, dtype=np.uint64)
        )
        return sampler.plain_band_keys(
            np.append(np.frombuffer(shingles, np.uint64), unique_shingles)
        )

    def compute_buckets(
        content, unique_weight, shared_weight, num_unique, num_shared, shingles, weights
    ) -> np.ndarray:
        band_keys = []
        if can_reach_threshold(threshold, shared_weight, unique_weight):
            band_keys.append(hash_weighted(content, unique_weight, shingles, weights))
        if can_reach_threshold(threshold, num_shared, num_unique):
            band_keys.append(hash_unweighted(content, num_unique, shingles))
        return np.concatenate(band_keys)

    @arrow_udf("array<bigint>")
    def buckets_udf(*columns):
        return pa.array(
            list(map(compute_buckets, *map(objects, columns))), pa.list_(pa.int64())
        )

    bucketed = profiles.withColumn(
        "buckets", buckets_udf("content", *_SIZE_COLUMNS, "shingles", "weights")
    )
    return bucketed.withColumn("node", monotonically_increasing_id())


def _labels(
    nodes: DataFrame, config: WeightedMinHash, threshold: float, stage: Stage
) -> DataFrame:
    """Return the cluster `label` for each distinct `content`."""
    entries = nodes.selectExpr("explode(buckets) AS bucket", "node", *_SIZE_COLUMNS)
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"), expr("min_by(node, own / shared) AS pivot")
    )
    non_pivots = stage(
        join_summary(entries, buckets.filter("size > 1"), ["bucket"]).filter(
            "node <> pivot"
        )
    )
    pivot_labels = connected_components(
        stage(
            _verify_candidates(_build_pivot_tiles(non_pivots, config), nodes, threshold)
        )
    )
    candidates = stage(
        _apply_labels(_prune_candidates(non_pivots, threshold), "node", pivot_labels)
    )
    residual_labels = connected_components(
        stage(
            _verify_candidates(
                _build_residual_tiles(candidates, config), nodes, threshold
            )
        )
    )
    labels = _apply_labels(nodes.select("content", "node"), "node", pivot_labels)
    return _apply_labels(labels, "label", residual_labels).select("content", "label")


def _apply_labels(df: DataFrame, join_key: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(join_key, "new"), join_key, "left")
    return joined.withColumn("label", coalesce("new", join_key)).drop("new")


def _build_pivot_tiles(non_pivots: DataFrame, config: WeightedMinHash) -> DataFrame:
    """Build tiles that compare each pivot once with every other member of its buckets."""
    pairs = non_pivots.groupBy("pivot", "node").agg(F.max("size").alias("size"))
    tile_sql = (
        f"xxhash64(pivot, pmod(xxhash64(node), size DIV {config.probes_per_tile} + 1))"
    )
    sides_sql = "stack(2, true, pivot, false, node) AS (probe, node)"
    return (
        pairs.selectExpr(f"{tile_sql} AS tile", sides_sql)
        .distinct()
        .withColumn("label", col("node"))
    )


def _prune_candidates(non_pivots: DataFrame, threshold: float) -> DataFrame:
    """Keep members that could still reach the threshold, given that unique shingles never match."""
    candidates = non_pivots.filter("size > 2")
    bucket_minimums = candidates.groupBy("bucket").agg(
        F.min("own").alias("least_own"), F.min("n_own").alias("fewest_own")
    )
    can_match_sql = f"""shared >= {threshold}D * (shared + own + least_own)
        OR n_shared >= {threshold}D * (n_shared + n_own + fewest_own)"""
    return (
        join_summary(candidates, bucket_minimums, ["bucket"])
        .filter(can_match_sql)
        .select("bucket", "node")
    )


def _build_residual_tiles(members: DataFrame, config: WeightedMinHash) -> DataFrame:
    """Build tiles that compare members outside a bucket's largest cluster with the whole bucket."""
    clusters = members.groupBy("bucket", "label").agg(
        count("*").alias("n"), expr("bit_xor(xxhash64(node)) AS roster")
    )
    buckets = clusters.groupBy("bucket").agg(
        expr("max_by(label, struct(n, label)) AS largest"),
        expr(f"ceil((sum(n) - max(n)) / {config.probes_per_tile}) AS height"),
        expr(f"ceil(sum(n) / {config.targets_per_tile}) AS width"),
        expr("bit_xor(roster) AS roster"),
    )
    # Deduplicate buckets, since several bands often group exactly the same documents.
    unresolved = first_per_key(
        buckets.filter("height > 0"), ["largest", "roster"], ["bucket"]
    )
    tiles_sql = """inline(concat(
        transform(sequence(0, height - 1),
            i -> (xxhash64(bucket, i, pmod(xxhash64(node), width)) AS tile, false AS probe)),
        transform(if(label = largest, array(), sequence(0, width - 1)),
            j -> (xxhash64(bucket, pmod(xxhash64(node), height), j) AS tile, true AS probe))))"""
    return join_summary(members, unresolved, ["bucket"]).selectExpr(
        tiles_sql, "node", "label"
    )


class _TileMember(NamedTuple):
    tile: int
    probe: bool
    label: int
    own: float
    shared: float
    n_own: int
    n_shared: int
    shingles: bytes
    weights: bytes


def _verify_candidates(
    tiles: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return enough edges between labels to connect every similar probe-target pair in a tile."""

    def find_edges(batches):
        row_batches = (zip(*map(objects, batch.columns)) for batch in batches)
        members = (_TileMember(*row) for batch in row_batches for row in batch)
        indexed_tile = None
        for (tile, is_probe), group in groupby(members, attrgetter("tile", "probe")):
            if is_probe:
                indexed_tile = tile
                probe_index = _ProbeIndex(list(group), threshold)
            elif tile == indexed_tile:
                for target in group:
                    yield from probe_index.link(target)

    def emit_edge_batches(batches):
        for edges in batched(find_edges(batches), 10_000):
            yield pa.record_batch(list(np.array(edges, np.int64).T), ["one", "other"])

    members = tiles.join(nodes, "node").select(*_TileMember._fields)
    sorted_members = members.repartition("tile").sortWithinPartitions(
        "tile", desc("probe")
    )
    return sorted_members.mapInArrow(emit_edge_batches, "one bigint, other bigint")


class _ProbeIndex:
    """An index of one tile's probes, for comparing each streamed target with all probes at once."""

    def __init__(self, members: list[_TileMember], threshold: float) -> None:
        shingles = np.frombuffer(
            b"".join(member.shingles for member in members), np.uint64
        )
        self._vocabulary, self._terms = np.unique(shingles, return_inverse=True)
        self._weights = np.frombuffer(
            b"".join(member.weights for member in members), np.float32
        )
        self._starts = sizes_to_offsets(
            [len(member.shingles) // 8 for member in members]
        )[:-1]
        # Sizes and overlaps have two columns: TF-IDF weighted and unweighted.
        self._shared = np.array(
            [(member.shared, member.n_shared) for member in members]
        )
        self._totals = self._shared + [(member.own, member.n_own) for member in members]
        self._labels = np.array([member.label for member in members])
        self._merged: dict[int, int] = {}
        # A pair meets the threshold if its overlap reaches this fraction of its combined weight.
        self._share = threshold / (1 + threshold)

    def link(self, target: _TileMember) -> Iterator[tuple[int, int]]:
        """Merge the clusters of `target` and all similar probes, and yield the new edges."""
        label = target.label
        while label in self._merged:
            label = self._merged[label]
        shared = np.array([target.shared, target.n_shared])
        min_overlap = self._share * (
            self._totals + (shared + (target.own, target.n_own))
        )
        is_candidate = (self._labels != label) & (
            np.minimum(self._shared, shared) >= min_overlap
        ).any(1)
        if not is_candidate.any():
            return
        matched_labels = set(
            self._labels[
                is_candidate & (self._overlaps(target) >= min_overlap).any(1)
            ].tolist()
        )
        if matched_labels:
            root_label = matched_labels.pop()
            for other_label in (label, *matched_labels):
                self._merged[other_label] = root_label
                self._labels[self._labels == other_label] = root_label
                yield root_label, other_label

    def _overlaps(self, target: _TileMember) -> np.ndarray:
        shingles = np.frombuffer(target.shingles, np.uint64)
        term_ids = np.searchsorted(self._vocabulary[:-1], shingles)
        in_vocabulary = self._vocabulary[term_ids] == shingles
        weights = np.zeros(len(self._vocabulary), np.float32)
        weights[term_ids[in_vocabulary]] = np.frombuffer(target.weights, np.float32)[
            in_vocabulary
        ]
        min_weights = np.minimum(weights[self._terms], self._weights)
        weighted = np.add.reduceat(min_weights, self._starts, dtype=np.float64)
        unweighted = np.add.reduceat(min_weights > 0, self._starts, dtype=np.int32)
        return np.column_stack([weighted, unweighted])
