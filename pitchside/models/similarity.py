"""Find matches with similar momentum profiles using an approximate nearest-neighbour join.

A k-d tree, fitted to a bounded sample, partitions the profiles into cells of about equal size. A
match's neighbours in its own cell bound the search radius for its true neighbours. Only a fixed
number of the nearest cells in that radius are probed, so work per match does not grow with the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number

from pitchside.core.scratch import checkpoint_with_metrics
from pitchside.core.session import register_module_by_value

register_module_by_value(__name__)

_SAMPLES_PER_CELL = 16
_MAX_DEPTH = 16
_DISTANCE_BATCH_SIZE = 1 << 17
_ROUTING_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 1e-9


def build_momentum_profiles(
    momentum: DataFrame, n_bins: int = 9, bin_minutes: int = 10
) -> DataFrame:
    """Return each match's mean momentum per time bin, dropping matches with an empty bin."""
    mean_exprs = ", ".join(
        f"avg(if((match_minute - 1) DIV {bin_minutes} = {bin_idx}, momentum, NULL))"
        for bin_idx in range(n_bins)
    )
    return (
        momentum.where("match_minute >= 1")
        .groupBy("match_id")
        .agg(expr(f"array({mean_exprs}) AS profile"))
        .where("forall(profile, mean -> mean IS NOT NULL)")
    )


@dataclass(frozen=True)
class _KDTree:
    """A complete k-d tree in heap order. Match id breaks ties to avoid skew from equal profiles."""

    depth: int
    axis: np.ndarray
    cut: np.ndarray
    cut_id: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, ids: np.ndarray, depth: int) -> _KDTree:
        size = 1 << depth
        tree = cls(depth, np.zeros(size, int), np.zeros(size), np.zeros(size, np.int64))
        rows_by_node = {1: np.arange(len(ids))}
        for node in range(1, size):
            rows = rows_by_node.pop(node)
            if len(rows):
                quartiles = np.sort(points[rows], axis=0)[
                    [len(rows) // 4, 3 * len(rows) // 4]
                ]
                axis = np.ptp(quartiles, axis=0).argmax()
                rows = rows[np.lexsort((ids[rows], points[rows, axis]))]
                median = rows[len(rows) // 2]
                tree.axis[node], tree.cut[node] = axis, points[median, axis]
                tree.cut_id[node] = ids[median]
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = np.split(
                rows, [len(rows) // 2]
            )
        return tree

    def home(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the leaf cell that contains each point."""
        node = np.ones(len(ids), np.int64)
        for _ in range(self.depth):
            delta = points[np.arange(len(ids)), self.axis[node]] - self.cut[node]
            node = 2 * node + (
                (delta > 0) | ((delta == 0) & (ids >= self.cut_id[node]))
            )
        return node

    def nearest(
        self, points: np.ndarray, radius: np.ndarray, max_cells: int
    ) -> tuple[np.ndarray, ...]:
        """Return (row, cell) pairs for up to `max_cells` nearest cells in each point's `radius`."""
        rows = np.arange(len(points))[:, None]
        node = np.ones_like(rows)
        offsets = np.zeros_like(points)[:, None]
        for _ in range(self.depth):
            axis = self.axis[node]
            delta = points[rows, axis] - self.cut[node]
            far_offsets = offsets.copy()
            np.put_along_axis(far_offsets, axis[..., None], delta[..., None], axis=2)
            near_child = 2 * node + (delta > 0)
            node = np.hstack([near_child, near_child ^ 1])
            offsets = np.hstack([offsets, far_offsets])
            nearest_idx = np.argsort((offsets**2).sum(axis=2), kind="stable")[
                :, :max_cells
            ]
            node = node[rows, nearest_idx]
            offsets = offsets[rows, nearest_idx]
        row, col = np.nonzero(np.linalg.norm(offsets, axis=2) < radius[:, None])
        return row, node[row, col]


def _to_arrays(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    points = np.concatenate(pdf["profile"].to_numpy()).reshape(len(pdf), -1)
    return points, pdf["match_id"].to_numpy()


def _find_nearest_neighbors(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return up to `k` nearest candidates within each query's `reach`, excluding the query itself."""
    (points, ids), (targets, target_ids) = _to_arrays(queries), _to_arrays(candidates)
    radius = queries["reach"].to_numpy() * (1 + _ROUNDING_TOLERANCE)
    center = np.median(targets, axis=0)
    centered_points = points - center
    centered_targets = targets - center
    # Rank by squared distance minus the query's squared norm, computed with a matrix product.
    sq_norms = (centered_targets**2).sum(axis=1)
    scaled_targets = -2 * centered_targets.T
    max_score = radius**2 - (centered_points**2).sum(axis=1) * (1 - _ROUNDING_TOLERANCE)
    self_idx = pd.Index(target_ids).get_indexer(ids)
    k = min(k, len(targets))
    n_batches = math.ceil(len(points) * len(targets) / _DISTANCE_BATCH_SIZE)
    index_pairs = []
    for rows in np.array_split(np.arange(len(points)), n_batches):
        scores = centered_points[rows] @ scaled_targets
        scores += sq_norms
        in_targets = self_idx[rows] >= 0
        scores[in_targets, self_idx[rows][in_targets]] = np.inf
        has_neighbor = scores.min(axis=1) <= max_score[rows]
        top_k = np.argpartition(scores[has_neighbor], k - 1, axis=1)[:, :k]
        index_pairs.append((np.repeat(rows[has_neighbor], k), top_k.ravel()))
    query_idx, target_idx = np.concatenate(index_pairs, axis=1)
    distance = np.linalg.norm(points[query_idx] - targets[target_idx], axis=1)
    pairs = {
        "match_id": ids[query_idx],
        "other_match_id": target_ids[target_idx],
        "distance": distance,
    }
    return pd.DataFrame(pairs)[
        (distance <= radius[query_idx]) & (target_idx != self_idx[query_idx])
    ]


def _fit_kd_tree(profiles: DataFrame, n_matches: int, cell_size: int) -> _KDTree:
    depth = min(_MAX_DEPTH, math.ceil(math.log2(max(1, n_matches / cell_size))))
    sample_size = _SAMPLES_PER_CELL << depth
    sample = profiles.where(
        f"pmod(xxhash64(match_id), {max(1, n_matches)}) < {sample_size}"
    ).toArrow()
    return _KDTree.fit(
        np.array(sample["profile"].to_pylist()), sample["match_id"].to_numpy(), depth
    )


def find_nearest_matches(
    profiles: DataFrame, k: int = 5, cell_size: int = 1024, visits: int = 16
) -> DataFrame:
    """Return each match's `k` nearest neighbours in `visits` cells, with `distance` and `place`."""
    profiles, metrics = checkpoint_with_metrics(profiles, matches="count(*)")
    tree = _fit_kd_tree(profiles, metrics["matches"], cell_size)
    # Once the tree is as deep as its sample allows, salt oversized cells by a hash of the match id.
    n_salts = max(1, math.ceil(metrics["matches"] / (cell_size << tree.depth)))

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points, ids = _to_arrays(batch)
            salts = (pd.util.hash_array(ids) % n_salts).astype(np.int64)
            yield batch.assign(home=tree.home(points, ids) * n_salts + salts)

    def add_search_radius(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        cell_pdf = cell_pdf.assign(reach=np.inf)
        if len(cell_pdf) <= k:
            return cell_pdf
        kth_distance = (
            _find_nearest_neighbors(cell_pdf, cell_pdf, k)
            .groupby("match_id")["distance"]
            .max()
        )
        return cell_pdf.assign(reach=cell_pdf["match_id"].map(kth_distance))

    def route_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=batch["home"])
            for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                chunk = batch.iloc[start : start + _ROUTING_BATCH_SIZE]
                row, cell = tree.nearest(
                    _to_arrays(chunk)[0], chunk["reach"].to_numpy(), visits
                )
                for salt in range(n_salts):
                    queries = chunk.iloc[row].assign(cell=cell * n_salts + salt)
                    yield queries[queries["cell"] != queries["home"]]

    def search_cell(queries: pd.DataFrame) -> pd.DataFrame:
        candidates = queries[queries["cell"] == queries["home"]]
        return (
            _find_nearest_neighbors(queries, candidates, k)
            if len(candidates)
            else pd.DataFrame()
        )

    base_schema = "match_id bigint, profile array<double>, home bigint"
    distance_window = Window.partitionBy("match_id").orderBy(
        "distance", "other_match_id"
    )
    return (
        profiles.mapInPandas(assign_cells, base_schema)
        .groupBy("home")
        .applyInPandas(add_search_radius, f"{base_schema}, reach double")
        .mapInPandas(route_queries, f"{base_schema}, reach double, cell bigint")
        .groupBy("cell")
        .applyInPandas(
            search_cell, "match_id bigint, other_match_id bigint, distance double"
        )
        .withColumn("place", row_number().over(distance_window))
        .where(F.col("place") <= k)
        .select("match_id", "place", "other_match_id", "distance")
    )
