"""Hard negative mining for contrastive training.

A hard negative has a different label from the anchor but scores almost as high as a positive.
Scores are exact integer inner products, so results do not depend on summation order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, expr

from pitchside.core.scratch import checkpointed
from pitchside.llm.steps import scratch

_RESULT_SCHEMA = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
    "positive_score bigint, negative_score bigint"
)
# Sort order: anchor, descending score, positives before negatives, id. Fields are big-endian and
# unsigned so that keys can be compared as bytes.
_SORT_KEY_FORMAT = ">QQ?Q"
_SIGN_OFFSET = 1 << 63
_MAX_SCORES_PER_BATCH = 1 << 21

# Takes an anchor's scores, same-label mask and positive scores, and returns the selected indices.
_CandidateSelector = Callable[[np.ndarray, np.ndarray, list[int]], np.ndarray]


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    floor_percent: int = 80,
    scale: float = 256.0,
    tile_values: int = 1 << 21,
) -> DataFrame:
    """Return the top `negatives` within a score window for each of an anchor's top `positives`.

    `embeddings` has an integer `vec_id` and `label`, and an `embedding` whose components x are
    quantized to floor(`scale` * x). A row's score is its inner product with the anchor. Rows rank
    by descending score, with ties broken by ascending id. Positives are other rows with the
    anchor's label. A positive's window contains the rows with other labels that score from
    `floor_percent` to 100 percent of its score; higher-scoring rows are likely mislabelled. The
    window is empty if the positive scores below zero. The result has `anchor_id`, `positive_id`,
    a one-based `rank`, `negative_id` and both scores.

    Every anchor is scored against every row, in tiles of at most about `tile_values` components
    per side. The first pass finds the positives and only scores rows with the anchor's label. In
    the second, each tile emits only its local top negatives per window, which together must include
    the global top negatives. A single shuffle sorts them by anchor and descending score. They are
    then streamed, with each positive opening its window, so an anchor's rows are never all held in
    memory.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the first by label and vector; identical vectors remain separate
    rows. Shorter vectors are zero-padded, and scores are clamped to the signed 64-bit range. The
    output is empty if there are no rows or no anchors.
    """
    if min(positives, negatives) < 1 or not 0 <= floor_percent <= 100:
        raise ValueError(
            "Ask for a positive, a negative, and a window of 0 to 100 percent."
        )
    spark = embeddings.sparkSession
    with scratch(spark) as stage:
        vectors = stage(_prepare_embeddings(embeddings, is_anchor, scale))
        tiles = _EmbeddingTiles.of(vectors, tile_values)
        anchors = vectors.filter("is_anchor")
        rank_sql = (
            "row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id)"
        )
        top_positives = stage(
            tiles.scores(
                anchors.withColumn("tops", array()), partial(_find_positives, positives)
            )
            .withColumn("place", expr(rank_sql))
            .filter(col("place") <= positives)
        )
        positive_scores = top_positives.groupBy(col("anchor_id").alias("vec_id")).agg(
            collect_list("score")
        )
        anchors_with_scores = anchors.join(
            positive_scores.toDF("vec_id", "tops"), "vec_id"
        )
        select_negatives = partial(
            _select_negatives_in_windows, negatives, floor_percent
        )
        candidate_negatives = tiles.scores(
            anchors_with_scores, partial(_score_and_select, select_negatives)
        )
        scores = top_positives.selectExpr(
            "anchor_id", "score", "false AS is_negative", "vec_id"
        ).union(
            stage(candidate_negatives).selectExpr(
                "anchor_id", "score", "true", "vec_id"
            )
        )
        sort_keys = scores.rdd.map(lambda row: (_encode_sort_key(*row), None))
        by_anchor = sort_keys.repartitionAndSortWithinPartitions(
            tiles.count, _anchor_hash
        )
        triplets = by_anchor.mapPartitions(
            partial(_sweep_sorted_keys, negatives, floor_percent)
        )
        return checkpointed(
            spark.createDataFrame(triplets, _RESULT_SCHEMA, verifySchema=False)
        )


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    is_finite_sql = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    vector = expr(
        f"transform(embedding, x -> floor({float(scale)}D * double(x))) AS vector"
    )
    row = F.struct(expr("bigint(label) AS label"), vector, is_anchor.alias("is_anchor"))
    return (
        embeddings.filter(
            f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite_sql}"
        )
        .groupBy(expr("bigint(vec_id) AS vec_id"))
        .agg(F.min(row).alias("row"))
        .select("vec_id", "row.*")
    )


@dataclass(frozen=True)
class _EmbeddingTiles:
    """A tiled cross join of anchors and `rows`, with one task per pair of anchor and row blocks."""

    rows: DataFrame
    width: int
    anchor_blocks: int
    row_blocks: int

    @classmethod
    def of(cls, vectors: DataFrame, tile_values: int) -> _EmbeddingTiles:
        stats = vectors.selectExpr(
            "count(*)", "count_if(is_anchor)", "max(size(vector))"
        ).first()
        num_rows, num_anchors, width = (stat or 1 for stat in stats)
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        anchor_blocks, row_blocks = (
            -(-n * width // tile_values) for n in (num_anchors, num_rows)
        )
        return cls(
            vectors, width, anchor_blocks, max(row_blocks, parallelism // anchor_blocks)
        )

    @property
    def count(self) -> int:
        return self.anchor_blocks * self.row_blocks

    def scores(
        self, anchors: DataFrame, score_tile: Callable[[pa.Table, int], pa.Table]
    ) -> DataFrame:
        """Run `score_tile(tile, width)` on each tile to get `anchor_id`, `score` and `vec_id`."""
        anchor_blocks = self.anchor_blocks
        row_blocks = self.row_blocks
        width = self.width
        padded_sql = (
            f"concat(vector, array_repeat(0L, {width} - size(vector))) AS vector"
        )
        first_tile_sql = f"pmod(hash(vec_id), {anchor_blocks}) * {row_blocks}"
        anchor_tiles_sql = f"explode(sequence({first_tile_sql}, {first_tile_sql} + {row_blocks - 1})) AS tile"
        row_tiles_sql = f"explode(sequence(pmod(hash(vec_id), {row_blocks}), {self.count - 1}, {row_blocks}))"
        replicated = anchors.selectExpr(
            "vec_id",
            "label",
            padded_sql,
            "CAST(tops AS array<bigint>) AS tops",
            anchor_tiles_sql,
        ).union(
            self.rows.selectExpr("vec_id", "label", padded_sql, "NULL", row_tiles_sql)
        )
        tiles = replicated.repartitionById(self.count, "tile").groupBy("tile")
        schema = "anchor_id bigint, score bigint, vec_id bigint"
        return tiles.applyInArrow(lambda tile: score_tile(tile, width), schema)


def _find_positives(most: int, tile: pa.Table, width: int) -> pa.Table:
    """Find each anchor's top positives in the tile, scoring only rows with the same label."""
    tile = tile.sort_by("label")
    labels = tile["label"].to_numpy()
    anchor_labels = np.unique(labels[tile["tops"].is_valid().to_numpy()])
    starts, stops = (
        np.searchsorted(labels, anchor_labels, side) for side in ("left", "right")
    )
    label_groups = [tile[start:stop] for start, stop in zip(starts, stops)] or [
        tile[:1]
    ]
    return pa.concat_tables(
        _score_and_select(partial(_select_top_positives, most), group, width)
        for group in label_groups
    )


def _score_and_select(
    choose: _CandidateSelector, tile: pa.Table, width: int
) -> pa.Table:
    anchors = tile.filter(tile["tops"].is_valid())
    candidates = tile.filter(tile["tops"].is_null()).sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    labels = candidates["label"].to_numpy()
    matrices = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        for table in (anchors, candidates)
    )
    results = [np.empty((3, 0), np.int64)]
    for anchor, scores in zip(
        anchors.drop_columns("vector").to_pylist(), _inner_products(*matrices)
    ):
        anchor_id = anchor["vec_id"]
        same_label = labels == anchor["label"]
        non_self = np.flatnonzero(ids != anchor_id)
        selected = non_self[
            choose(scores[non_self], same_label[non_self], anchor["tops"])
        ]
        results.append(
            np.stack(
                [np.full(len(selected), anchor_id), scores[selected], ids[selected]]
            )
        )
    return pa.table(list(np.hstack(results)), ["anchor_id", "score", "vec_id"])


def _inner_products(
    anchors: np.ndarray, candidates: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each anchor's inner products with all candidates.

    Doubles are exact while the product of the two norms is below 2 ** 53. Larger products fall back
    to integer arithmetic.
    """
    candidates_f64 = candidates.astype(np.float64)
    norms = np.linalg.norm(candidates_f64, axis=1)
    batch_size = _MAX_SCORES_PER_BATCH // (len(candidates) + 1) + 1
    for start in range(0, len(anchors), batch_size):
        anchor_batch = anchors[start : start + batch_size]
        for anchor, products in zip(
            anchor_batch, anchor_batch.astype(np.float64) @ candidates_f64.T
        ):
            fallback_indices = np.flatnonzero(norms * np.linalg.norm(anchor) >= 2.0**52)
            products[fallback_indices] = 0
            scores = products.astype(np.int64)
            if len(fallback_indices):
                exact_scores = candidates[fallback_indices].astype(
                    object
                ) @ anchor.astype(object)
                scores[fallback_indices] = np.clip(
                    exact_scores, -_SIGN_OFFSET, _SIGN_OFFSET - 1
                )
            yield scores


def _rank_by_score(scores: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Stable-sort ascending `indices` by descending score. Rows are in id order, so ids break ties."""
    return indices[np.argsort(~scores[indices], kind="stable")]


def _select_top_positives(
    most: int, scores: np.ndarray, alike: np.ndarray, _: list[int]
) -> np.ndarray:
    indices = np.flatnonzero(alike)
    if len(indices) > most:
        indices = indices[
            scores[indices] >= np.partition(scores[indices], -most)[-most]
        ]
    return _rank_by_score(scores, indices)[:most]


def _select_negatives_in_windows(
    most: int,
    floor_percent: int,
    scores: np.ndarray,
    alike: np.ndarray,
    tops: list[int],
) -> np.ndarray:
    lower_bounds = [-(-floor_percent * upper // 100) for upper in tops]
    in_range = (scores >= min(lower_bounds)) & (scores <= max(tops))
    indices = _rank_by_score(scores, np.flatnonzero(in_range & ~alike))
    ranked_scores = scores[indices]
    top_per_window = [
        indices[(ranked_scores >= lower) & (ranked_scores <= upper)][:most]
        for lower, upper in zip(lower_bounds, tops)
    ]
    return np.unique(np.concatenate(top_per_window))


def _encode_sort_key(
    anchor_id: int, score: int, is_negative: bool, vec_id: int
) -> bytes:
    return struct.pack(
        _SORT_KEY_FORMAT,
        anchor_id + _SIGN_OFFSET,
        ~score + _SIGN_OFFSET,
        is_negative,
        vec_id + _SIGN_OFFSET,
    )


def _decode_sort_key(key: bytes) -> tuple[int, int, bool, int]:
    anchor_id, score, is_negative, vec_id = struct.unpack(_SORT_KEY_FORMAT, key)
    return (
        anchor_id - _SIGN_OFFSET,
        ~(score - _SIGN_OFFSET),
        is_negative,
        vec_id - _SIGN_OFFSET,
    )


def _anchor_hash(key: bytes) -> int:
    return zlib.crc32(key[:8])


def _sweep_sorted_keys(
    most: int, floor_percent: int, keys: Iterable[tuple[bytes, None]]
) -> Iterator[tuple]:
    """Yield result rows from sorted keys.

    A window closes once it is full or scores drop below its lower bound.
    """
    current_anchor_id, windows = None, []
    for key, _ in keys:
        anchor_id, score, is_negative, vec_id = _decode_sort_key(key)
        if anchor_id != current_anchor_id:
            current_anchor_id, windows = anchor_id, []
        if not is_negative:
            windows.append((vec_id, score, 0))
            continue
        windows = [
            (positive_id, positive_score, rank + 1)
            for positive_id, positive_score, rank in windows
            if rank < most and floor_percent * positive_score <= 100 * score
        ]
        for positive_id, positive_score, rank in windows:
            yield anchor_id, positive_id, rank, vec_id, positive_score, score
