"""Team ratings based on goal margins, adjusted for opponent strength."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pitchside.core.scratch import checkpointed, checkpoint_with_metrics
from pitchside.operators.standings import get_team_results


def compute_team_ratings(
    results: DataFrame,
    mean_rating: float = 100.0,
    prior_draws: int = 5,
    tolerance: float = 0.0005,
    max_iterations: int = 1000,
) -> DataFrame:
    """Rate every team in `results` to within `tolerance` of the exact solution.

    A team's rating is the mean, over its matches, of its margin plus its opponent's rating, with
    `prior_draws` extra draws against a team rated `mean_rating`. These equations form a symmetric,
    strictly diagonally dominant system, solved by conjugate gradients with a Jacobi preconditioner.
    The stopping criterion uses the error bound `max(abs(residual)) / prior_draws`.

    Each iteration runs one join and one aggregation, and sends only five metrics to the driver.
    """
    matchups = checkpointed(
        get_team_results(results)
        .groupBy("team_id", "opponent_id")
        .agg(expr("count(*) AS meetings"), expr("sum(scored - conceded) AS margin"))
    )
    teams = (
        matchups.groupBy("team_id")
        .agg(
            expr(f"sum(meetings) + {prior_draws} AS weight"),
            expr("double(sum(margin)) AS residual"),
        )
        .selectExpr("*", "0D AS strength", "residual / weight AS direction")
    )
    for _ in range(max_iterations):
        teams, metrics = checkpoint_with_metrics(
            _apply_system_matrix(teams, matchups),
            worst="max(abs(residual))",
            size="sum(residual * residual / weight)",
            curvature="sum(direction * effect)",
            overlap="sum(residual * effect / weight)",
            effect_size="sum(effect * effect / weight)",
        )
        if (metrics["worst"] or 0) <= tolerance * prior_draws:
            return teams.selectExpr(
                "team_id",
                f"weight - {prior_draws} AS match_count",
                f"strength + {mean_rating}D AS rating",
            )
        alpha = metrics["size"] / metrics["curvature"]
        next_sq_norm = (
            metrics["size"]
            - 2 * alpha * metrics["overlap"]
            + alpha**2 * metrics["effect_size"]
        )
        beta = next_sq_norm / metrics["size"]
        residual = col("residual") - alpha * col("effect")
        teams = teams.withColumns(
            {
                "strength": col("strength") + alpha * col("direction"),
                "residual": residual,
                "direction": residual / col("weight") + beta * col("direction"),
            }
        )
    raise RuntimeError(f"The ratings did not settle within {max_iterations} steps.")


def _apply_system_matrix(teams: DataFrame, matchups: DataFrame) -> DataFrame:
    """Set `effect` to the product of the system matrix and the `direction` vector."""
    opponents = teams.selectExpr("team_id AS opponent_id", "direction")
    joined = matchups.join(opponents, "opponent_id")
    off_diagonal = joined.selectExpr("team_id", "-meetings * direction AS effect")
    diagonal = teams.withColumn("effect", expr("weight * direction"))
    return (
        diagonal.unionByName(off_diagonal, allowMissingColumns=True)
        .groupBy("team_id")
        .agg(*(expr(f"sum({name}) AS {name}") for name in diagonal.columns[1:]))
    )
