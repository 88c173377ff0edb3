"""SimHash fingerprinting and near-duplicate search within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_count, ceil, coalesce, count, expr, lit

from pitchside.core.graphs import connected_components, local_component_labels
from pitchside.core.scratch import checkpointed
from pitchside.core.skew import join_summary
from pitchside.llm.arrays import (
    SLICE_BYTES,
    sizes_to_parent_indices,
    split_words,
    chunk_ranges,
    count_terms,
    build_vocabulary,
)
from pitchside.llm.steps import Stage, broadcast_if_small, scratch

BITS = 64
_FULL_WEIGHT_BYTES = 16
_TALLY_BYTES = 256 * 8


def fingerprint(text: Column | str) -> Column:
    """Compute the 64-bit SimHash of a text (Charikar, 2002). Null and blank texts hash to 0.

    Each distinct lowercased word casts a weighted vote for the bits of its hash. The weight grows
    with the log of its term frequency and with its length, capped at 16 bytes. Length is a proxy
    for rarity, so a fingerprint depends only on its own text and is comparable across corpora.
    """

    @arrow_udf("bigint")
    def simhash(texts):
        sizes = pc.binary_length(texts).to_numpy() + _TALLY_BYTES
        chunks = [
            _compute_simhashes(texts[start:stop])
            for start, stop in chunk_ranges(sizes, SLICE_BYTES)
        ]
        return pa.array(np.concatenate(chunks))

    return simhash(coalesce(text, lit("")))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(left.bitwiseXOR(right)) / BITS


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`."""
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    radius: int = 3,
    key_blocks: int = 3,
    tile_size: int = 1024,
) -> DataFrame:
    """Cluster rows by fingerprint and return `doc_id`, `fingerprint`, `n_links` and `class_id`.

    Two rows are linked if their fingerprints differ in at most `radius` bits. Each connected
    component is a cluster whose `class_id` is its smallest non-null `doc_id`. Duplicate rows are
    linked like any others, and a null fingerprint is treated as that of an empty text. Empty input
    returns an empty DataFrame.

    Fingerprints are split into `radius + key_blocks` blocks, with one hash table keyed on each
    combination of `key_blocks` blocks (Manku, Jain and Das Sarma, 2007). The defaults give 20
    tables with keys of about 32 bits, enough for billions of texts. Fingerprints within the radius
    share at least one key, so the search is exact. Fingerprints are deduplicated first, skewed keys
    are split into tiles, and each tile returns counts and a spanning forest instead of all pairs.
    """
    if not 0 <= radius < radius + key_blocks <= BITS:
        raise ValueError("A key needs a block, and each block a bit.")
    masks = table_masks(radius, key_blocks)
    with scratch(fingerprints_df.sparkSession) as stage:
        doc_nodes_df = stage(
            fingerprints_df.selectExpr("doc_id", "coalesce(fingerprint, 0L) AS node")
        )
        nodes_df = stage(
            doc_nodes_df.groupBy("node").agg(
                count("*").alias("copies"), F.min("doc_id").alias("first")
            )
        )
        neighbours_df = stage(
            _find_neighbours(nodes_df, masks, radius, tile_size, stage)
        )
        link_counts_df = neighbours_df.groupBy("node").agg(
            F.sum("links").alias("links")
        )
        labelled_df = stage(
            nodes_df.join(
                connected_components(neighbours_df.select("node", "root")),
                "node",
                "left",
            )
            .join(link_counts_df, "node", "left")
            .selectExpr(
                "node",
                "first",
                "coalesce(label, node) AS label",
                "copies - 1 + coalesce(links, 0) AS n_links",
            )
        )
        clusters_df = labelled_df.groupBy("label").agg(F.min("first").alias("class_id"))
        joined_df = doc_nodes_df.join(
            join_summary(labelled_df, clusters_df, ["label"]), "node"
        )
        result_df = joined_df.selectExpr(
            "doc_id", "node AS fingerprint", "n_links", "class_id"
        )
        return checkpointed(result_df)


def _compute_simhashes(texts: pa.Array) -> np.ndarray:
    words, offsets = split_words(pc.utf8_lower(texts))
    vocabulary, hashes, vocab_indices = build_vocabulary(words)
    doc_indices, terms, counts = count_terms(
        sizes_to_parent_indices(np.diff(offsets)), vocab_indices
    )
    lengths = np.minimum(pc.binary_length(vocabulary).to_numpy(), _FULL_WEIGHT_BYTES)
    # Integer-valued weights sum exactly, so the result does not depend on term order.
    weights = lengths[terms] * np.frexp(counts)[1].astype(np.float64)
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
    result = np.empty((len(texts), BITS // 8), np.uint8)
    for byte_index, values in enumerate(
        hashes[terms].view(np.uint8).reshape(-1, BITS // 8).T
    ):
        histogram = np.bincount(
            doc_indices * 256 + values, weights, len(texts) * 256
        ).reshape(-1, 256)
        result[:, byte_index] = np.packbits(histogram @ signs > 0)
    return result.view(np.int64).ravel()


def table_masks(radius: int, key_blocks: int) -> list[int]:
    """Return the bitmask that selects the key of each hash table."""
    n_blocks = radius + key_blocks
    boundaries = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = [sum(selected) for selected in combinations(block_masks, key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_neighbours(
    nodes_df: DataFrame, masks: list[int], radius: int, tile_size: int, stage: Stage
) -> DataFrame:
    """Return each matched node's neighbour row count (`links`) and component `root`, per tile."""
    # Most keys have one entry, so bucket many keys into each cell. Split skewed cells into slices.
    cell_sql = (
        f"pmod(xxhash64(node & mask), {2 * nodes_df.count() // tile_size + 1}) AS cell"
    )
    tables_sql = (
        f"posexplode(array({', '.join(f'{mask}L' for mask in masks)})) AS (table, mask)"
    )
    entries_df = nodes_df.selectExpr("node", "copies", tables_sql).selectExpr(
        "node", "copies", "table", cell_sql
    )
    slice_counts_df = entries_df.groupBy("table", "cell").agg(
        ceil(count("*") / tile_size).alias("slices")
    )
    skewed_cells_df = stage(slice_counts_df.filter("slices > 1"))
    tiles_df = (
        entries_df.join(
            broadcast_if_small(skewed_cells_df, skewed_cells_df.count()),
            ["table", "cell"],
            "left",
        )
        .fillna(1, "slices")
        .withColumn("slice", expr("pmod(xxhash64(node), slices)"))
        .withColumn("other", expr("explode(sequence(0, slices - 1))"))
        .selectExpr(
            "table",
            "cell",
            "least(slice, other) AS low",
            "greatest(slice, other) AS high",
            "slice",
            "node",
            "copies",
        )
    )

    def search_tile(tile):
        neighbours = np.array(list(_neighbours(tile, masks, radius)), np.int64).reshape(
            -1, 3
        )
        return pa.table(list(neighbours.T), ["node", "links", "root"])

    by_tile = tiles_df.groupBy("table", "cell", "low", "high")
    return by_tile.applyInArrow(search_tile, "node bigint, links bigint, root bigint")


def _neighbours(
    tile: pa.Table, masks: list[int], radius: int
) -> Iterator[tuple[int, int, int]]:
    table_index, low_slice, high_slice = (
        tile[name][0].as_py() for name in ("table", "low", "high")
    )
    _, key_indices, key_counts = np.unique(
        tile["node"].to_numpy() & masks[table_index],
        return_inverse=True,
        return_counts=True,
    )
    has_shared_key = key_counts[key_indices] > 1
    nodes, row_counts, slices = (
        tile[name].to_numpy()[has_shared_key] for name in ("node", "copies", "slice")
    )
    xor_matrix = nodes[:, None] ^ nodes
    left, right = np.nonzero(np.bitwise_count(xor_matrix.view(np.uint64)) <= radius)
    pair_xor = xor_matrix[left, right]
    # Avoid double counting: use only the first table where a pair's keys match, and only the tile
    # for its two slices.
    keep_mask = (left != right) & (pair_xor & masks[table_index] == 0)
    keep_mask &= (slices[left] != slices[right]) | (low_slice == high_slice)
    for mask in masks[:table_index]:
        keep_mask &= pair_xor & mask != 0
    left, right = left[keep_mask], right[keep_mask]

    roots = local_component_labels(left, right, len(nodes))
    link_counts = np.bincount(left, row_counts[right], len(nodes)).astype(np.int64)
    return zip(
        nodes[link_counts > 0],
        link_counts[link_counts > 0],
        nodes[roots][link_counts > 0],
    )
