import datetime as dt
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pitchside.models.ratings import compute_team_ratings
from pitchside.models.similarity import find_nearest_matches
from pitchside.models.softmax import SoftmaxModel
from pitchside.models.styles import cluster_team_styles
from pitchside.models.team_groups import find_connected_teams
from pitchside.plans import seasons
from pitchside.plans.definitions import load_definition
from tests.builders import after_kick_off
from tests.compare import rows, run_sql


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


def compute_expected_df(query_name, data_dir):
    columns, records = run_sql(load_definition(query_name), data_dir)
    return pd.DataFrame(records, columns=columns)


def test_ratings_match_exact_solution_with_skewed_matchups(spark):
    rng = random.Random(0)
    pairs = [rng.sample(range(12), 2) for _ in range(40)] + [(0, 1)] * 5000 + [(12, 13)]
    results = [
        (home, away, rng.randint(0, 5), rng.randint(0, 3)) for home, away in pairs
    ]
    coefficients = 5.0 * np.eye(14)
    rhs = np.full(14, 500.0)
    for home, away, home_goals, away_goals in results:
        goal_diff = home_goals - away_goals
        for team, opponent, margin in (
            (home, away, goal_diff),
            (away, home, -goal_diff),
        ):
            coefficients[team, team] += 1
            coefficients[team, opponent] -= 1
            rhs[team] += margin

    columns = ["home_team_id", "away_team_id", "home_goals", "away_goals"]
    results_df = spark.createDataFrame(results, columns)
    _, match_counts, ratings = zip(*rows(compute_team_ratings(results_df)))
    assert list(match_counts) == list(np.diag(coefficients) - 5)
    assert ratings == pytest.approx(np.linalg.solve(coefficients, rhs), abs=0.001)


def test_connected_teams_handles_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-10, 50), 60)
    star = [(100, leaf) for leaf in range(70, 100)]
    matches_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), *star, *star, (61, 60), (65, 65)],
        ["home_team_id", "away_team_id"],
    )
    groups = [
        range(-10, 50),
        range(60, 62),
        range(65, 66),
        range(66, 67),
        range(70, 101),
    ]
    teams_df = spark.createDataFrame(
        [(team,) for group in groups for team in group], ["team_id"]
    )
    assert rows(find_connected_teams(teams_df, matches_df)) == [
        (team, group[0], len(group)) for group in groups for team in group
    ]


def assert_nearest_neighbors(neighbors_df, profiles):
    """Assert that `neighbors_df` matches a brute-force search of `profiles` (indexed by ID)."""
    for match_id, neighbors in (
        neighbors_df.toPandas().sort_values("place").groupby("match_id")
    ):
        distances = np.sqrt(
            ((profiles - profiles.loc[match_id]) ** 2).sum(axis=1)
        ).drop(match_id)
        assert neighbors["other_match_id"].is_unique
        assert np.allclose(
            neighbors["distance"], distances[neighbors["other_match_id"]]
        )
        assert np.allclose(neighbors["distance"], distances.nsmallest(5))
    assert neighbors_df.select("match_id").distinct().count() == len(profiles)


@pytest.mark.parametrize(("size", "cell_size"), [(3, 100), (40, 2), (600, 20)])
def test_nearest_matches_are_exact_when_all_cells_can_be_visited(
    spark, size, cell_size
):
    points = np.random.default_rng(0).normal(0, 8, (size, 9)).round()
    points[: size // 3] = points[0]
    points[::17, 3] += 30_000
    profiles_df = spark.createDataFrame(
        enumerate(points.tolist()), ["match_id", "profile"]
    )
    neighbors_df = find_nearest_matches(profiles_df, cell_size=cell_size, visits=32)
    assert_nearest_neighbors(neighbors_df, pd.DataFrame(points))


def test_nearest_matches_splits_oversized_cells_at_max_depth(spark, monkeypatch):
    monkeypatch.setattr("pitchside.models.similarity._MAX_DEPTH", 2)
    points = np.random.default_rng(1).normal(0, 8, (300, 9))
    profiles_df = spark.createDataFrame(
        enumerate(points.tolist()), ["match_id", "profile"]
    )
    assert_nearest_neighbors(
        find_nearest_matches(profiles_df, cell_size=20), pd.DataFrame(points)
    )


def test_nearest_matches_has_high_recall_with_default_visit_limit(spark):
    points = np.random.default_rng(2).normal(0, 8, (65_000, 9))
    df = spark.createDataFrame(
        pa.table({"match_id": range(65_000), "profile": list(points)})
    )
    neighbors = rows(
        find_nearest_matches(df).where("match_id < 200"), "match_id", "distance"
    )
    kth_distances = [
        np.sort(np.linalg.norm(points - point, axis=1))[5] for point in points[:200]
    ]
    assert len(neighbors) == 1000
    assert (
        np.mean(
            [dist <= kth_distances[match_id] + 1e-9 for match_id, dist in neighbors]
        )
        >= 0.95
    )


def test_similar_matches_compare_mean_momentum_in_nine_bands(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    band_means = compute_expected_df("momentum_bands", data_dir)
    profiles = band_means.pivot(
        index="match_id", columns="band", values="mean"
    ).dropna()
    assert_nearest_neighbors(seasons.similar_matches(spark, data_dir), profiles)


def test_softmax_recovers_training_class_frequencies(spark):
    train_df = spark.range(40_000).selectExpr(
        "id % 2 AS x", "if(id % 2 = 0, int(id % 20 = 0), 1 + int(id % 4 = 1)) AS label"
    )
    model = SoftmaxModel.fit(train_df, ["x"], ["1", "x"], classes=3)
    predictions = rows(model.predict(spark.range(2).toDF("x"), ["a", "b", "c"]))
    assert np.allclose(predictions, [(0, 0.9, 0.1, 0), (1, 0, 0.5, 0.5)], atol=0.005)


def test_goal_threat_meets_auc_and_calibration_targets_on_holdout(spark, large):
    labels = compute_expected_df("imminent_goals", large)
    holdout = labels.merge(seasons.goal_threat(spark, large).toPandas(), "outer")
    assert holdout.notna().all(axis=None)

    positives = holdout.scores.sum()
    negatives = (~holdout.scores).sum()
    auc = (
        holdout.probability.rank()[holdout.scores].mean() - (positives + 1) / 2
    ) / negatives
    assert auc >= 0.56
    assert holdout.probability.mean() == pytest.approx(holdout.scores.mean(), abs=0.03)


def test_style_clusters_assign_nearest_centroid_deterministically(spark, large):
    clustered_df = seasons.team_style_clusters(spark, large)
    teams = clustered_df.toPandas()
    rates = teams.filter(like="_per90")
    scaled = rates / rates.std()
    means = scaled.groupby(teams.cluster).mean()
    nearest = np.linalg.norm(
        scaled.to_numpy()[:, None] - means.to_numpy(), axis=2
    ).argmin(axis=1)
    assert list(means.index) == [0, 1, 2, 3]
    assert (nearest == teams.cluster).mean() >= 0.95
    reclustered_df = cluster_team_styles(clustered_df.drop("cluster").repartition(7))
    assert rows(reclustered_df, "team_id", "cluster") == rows(
        clustered_df, "team_id", "cluster"
    )


def test_distinct_player_estimate_is_within_tolerance(spark, large):
    exact = compute_expected_df("distinct_players", large)
    merged = exact.merge(
        seasons.distinct_players_estimate(spark, large).toPandas(), "outer"
    )
    assert (
        (merged.players - merged.truth).abs() <= np.maximum(2, 0.05 * merged.truth)
    ).all()
