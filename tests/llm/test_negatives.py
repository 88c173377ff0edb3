import random
from math import floor, inf, isfinite, nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from pitchside.llm.negatives import mine_hard_negatives
from pitchside.llm.queries import read_table, mine_standard_negatives
from tests.compare import rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_embeddings_df(spark, records):
    """Build a DataFrame of (id, vector, label) records, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in records], SCHEMA
    )
    colliding_columns = (
        "row",
        "vector",
        "is_anchor",
        "score",
        "tile",
        "tops",
        "rank",
        "anchor_id",
    )
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(colliding_columns, lit("extra"))
    )


def brute_force_negatives(records, is_anchor):
    valid_vectors = {
        vec_id: (label, [floor(256 * x) for x in vector])
        for vec_id, vector, label in records
        if None not in (vec_id, vector, label)
        and None not in vector
        and all(map(isfinite, vector))
    }
    negatives = []
    for anchor_id in filter(is_anchor, valid_vectors):
        anchor_label, anchor = valid_vectors[anchor_id]
        scored = [
            (sum(x * y for x, y in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, (label, vector) in valid_vectors.items()
            if vec_id != anchor_id
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [row for row in scored if row[2]][:5]:
            candidates = [
                row
                for row in scored
                if not row[2]
                and 80 * positive_score <= 100 * row[0] <= 100 * positive_score
            ]
            for rank, (score, negative_id, _) in enumerate(candidates[:5], 1):
                negatives.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return sorted(negatives)


def test_sample_embedding_negatives_match_brute_force(spark, data_root):
    table = pq.read_table(data_root / "sf0.1/embeddings.parquet", columns=SCHEMA.names)
    expected = brute_force_negatives(
        zip(*table.to_pydict().values()), lambda n: n % 100 == 0
    )
    negatives_df = mine_standard_negatives(
        read_table(spark, str(data_root / "sf0.1"), "embeddings")
    )
    assert rows(negatives_df) == expected and len(expected) > 100


@pytest.mark.parametrize("tile_values", [100, 1 << 21])
def test_matches_brute_force_with_ties_duplicate_vectors_and_invalid_rows(
    spark, tile_values
):
    rng = random.Random(1)
    vectors = [[rng.randint(-3, 3) / 256 for _ in range(3)] for _ in range(120)]
    vectors += [[2 / 256, 0.0, 1 / 256]] * 60 + [
        [0.0] * 3,
        [],
        [0.01],
        [-0.001, 0.0, 0.0],
    ]
    vectors += [
        None,
        [None, 1.0, 1.0],
        [nan, 1.0, 1.0],
        [1.0, inf, 1.0],
        [1.0, 1.0, -inf],
    ]
    rng.shuffle(vectors)
    records = [
        (n - 90, v, rng.choice([0, 0, 0, 1, 2, None])) for n, v in enumerate(vectors)
    ]
    records += [records[3], records[3], (None, [0.01] * 3, 0), (300, [0.01] * 3, 9)]
    negatives_df = mine_hard_negatives(
        make_embeddings_df(spark, records),
        col("vec_id") % 3 == 0,
        tile_values=tile_values,
    )
    assert rows(negatives_df) == brute_force_negatives(records, lambda n: n % 3 == 0)


def test_score_range_bounds_are_inclusive(spark):
    values = {0: 1, 9: 100, 1: 101, 2: 100, 3: 80, 4: 79, 5: 90, 8: -5, 6: -5}
    records = [(n, [float(x)], int(0 < n < 8)) for n, x in values.items()] + [
        (5, [95.0], 2)
    ]
    negatives_df = mine_hard_negatives(
        make_embeddings_df(spark, records), col("vec_id") == 0, scale=1
    )
    assert rows(negatives_df) == [
        (0, 9, 1, 2, 100, 100),
        (0, 9, 2, 5, 100, 90),
        (0, 9, 3, 3, 100, 80),
    ]


def test_large_scores_are_exact_and_saturate_on_overflow(spark):
    large, int64_max = 2**30 + 1, 2**63 - 1
    records = [
        (0, [large, 1], 0),
        (1, [large, 2], 0),
        (2, [large, 3], 1),
        (3, [large, 1], 1),
    ]
    records += [(4, [1e30, 0], 0), (5, [1e31, 0], 1)]
    negatives_df = mine_hard_negatives(
        make_embeddings_df(spark, records), col("vec_id") == 0, scale=1
    )
    assert rows(negatives_df) == [
        (0, 1, 1, 3, large**2 + 2, large**2 + 1),
        (0, 4, 1, 5, int64_max, int64_max),
    ]


@pytest.mark.parametrize(
    "listed", [[], [(1, [1.0], 0), (2, [1.0], 1)], [(0, [1.0], 0)]]
)
def test_returns_empty_without_rows_anchors_or_positives(spark, listed):
    assert rows(mine_standard_negatives(make_embeddings_df(spark, listed))) == []
