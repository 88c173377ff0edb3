"""Tests for physical plan properties that determine whether a query scales."""

import re

import pytest

from pitchside.core.skew import join_summary
from pitchside.operators import timeline
from pitchside.plans import match_page, matches, polls
from pitchside.plans.registry import discover_queries
from pitchside.sources.tables import Batch, KeyedTable
from tests.builders import make_stats_row
from tests.compare import rows

READ_ONLY_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__ in (polls.__name__, matches.__name__, match_page.__name__)
}

# Trigger AQE skew join handling with only a few thousand rows.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    settings({"spark.sql.debug.maxToStringFields": "500"})

    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_batch_id_range_is_pushed_down_to_keyed_table_scans(spark, tmp_path, plan):
    table = KeyedTable(spark, str(tmp_path), "id bigint", "id")
    table.rewrite(spark.range(100))
    table.replace(spark.range(50))
    physical_plan = plan(Batch.of(spark.range(40, 60), "id").touched(table.read()))
    scans = [line for line in physical_plan.splitlines() if "FileScan" in line]
    assert scans and all(
        "GreaterThanOrEqual(id,40), LessThanOrEqual(id,59)" in s for s in scans
    )


def test_join_summary_uses_skew_join_for_hot_key(spark, settings, plan):
    settings(AGGRESSIVE_SKEW_JOIN_CONF)
    ids_df = spark.range(100_000, numPartitions=8)
    skewed_df = ids_df.selectExpr("id", "if(id % 50 = 0, id, 1) AS key")
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in plan(joined_df)
