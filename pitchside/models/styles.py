"""Cluster teams into playing styles by their pass, cross, foul, tackle and dribble rates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from pitchside.core.ordering import last_per_key
from pitchside.core.scratch import checkpoint_with_metrics
from pitchside.schemas import SIDES, home_away_columns
from pitchside.sources.store import Store

STYLE_COUNTERS = ("passes", "total_crosses", "fouls", "tackles", "dribbled_attempts")

_TEAMS_PER_PARTITION = 200_000
_SEEDS = range(1, 6)


def compute_team_rates(
    store: Store, counters: Sequence[str] = STYLE_COUNTERS
) -> DataFrame:
    """Average `<counter>_per90` by team, using each match's last complete row from minute 45 on."""
    counter_cols = home_away_columns(counters)
    order_cols = ["match_minute", "match_minute_stats_id"]
    eligible_stats = store["match_minute_stats"].filter("match_minute >= 45")
    stats = eligible_stats.select("match_id", *order_cols, *counter_cols)
    stack_args = (
        ", ".join([f"{side}_team_id", *(f"{c}_{side}" for c in counters)])
        for side in SIDES
    )
    unpivot_sql = (
        f"stack(2, {', '.join(stack_args)}) AS (team_id, {', '.join(counters)})"
    )
    return (
        last_per_key(stats.dropna(), ["match_id"], order_cols)
        .join(
            store["football_match"].filter("home_team_id <> away_team_id"), "match_id"
        )
        .selectExpr("match_minute", unpivot_sql)
        .groupBy("team_id")
        .agg(
            expr("count(*) AS match_count"),
            *(
                expr(f"avg({name} * 90 / match_minute) AS {name}_per90")
                for name in counters
            ),
        )
    )


def cluster_team_styles(rates: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each team a `cluster` using k-means on its rates, scaled to unit variance.

    K-means initialisation depends on data layout, so features are rounded and rows are partitioned
    and sorted by team first. A run that produces an empty cluster is retried with another seed.
    """
    rate_cols = [name for name in rates.columns if name.endswith("_per90")]
    stddev_exprs = {name: f"stddev_pop({name})" for name in rate_cols}
    rates, metrics = checkpoint_with_metrics(rates, teams="count(*)", **stddev_exprs)
    if not metrics["teams"]:
        return rates.withColumn("cluster", lit(0))
    scaled_cols = (
        F.round(col(name) / (round(metrics[name], 9) or 1.0), 9) for name in rate_cols
    )
    team_features = rates.withColumn("features", array_to_vector(array(*scaled_cols)))
    training_data = team_features.repartition(
        math.ceil(metrics["teams"] / _TEAMS_PER_PARTITION), "team_id"
    ).sortWithinPartitions("team_id")
    for seed in _SEEDS:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters,
            maxIter=100,
            predictionCol="cluster",
        )
        model = kmeans.fit(training_data)
        cluster_sizes = model.summary.clusterSizes
        if all(cluster_sizes[: len(model.clusterCenters())]):
            break
    return model.transform(team_features).drop("features")
