"""Group teams into connected components, treating each match as an edge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pitchside.core.graphs import connected_components
from pitchside.core.scratch import staged
from pitchside.core.skew import join_summary


def find_connected_teams(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each team's `group_id` (the lowest team id in its component) and `group_size`."""
    edges = matches.select("home_team_id", "away_team_id").distinct()
    with staged(teams.sparkSession, edges) as staged_edges:
        components = connected_components(staged_edges).toDF("team_id", "label")
    labels = teams.join(components, "team_id", "left").selectExpr(
        "team_id", "coalesce(label, team_id) AS label"
    )
    groups = labels.groupBy("label").agg(
        F.min("team_id").alias("group_id"), count("*").alias("group_size")
    )
    return join_summary(labels, groups, ["label"]).drop("label")
