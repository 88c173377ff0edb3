"""Helpers that inspect physical plan metrics to report what a query actually read."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import DataFrame


class Scan(NamedTuple):
    """File scan metrics. `files` is counted after partition pruning; only the selected `buckets` are read."""

    files: int
    rows: int
    buckets: int | None
    is_shuffled: bool
    filters: str


def collect_scans(df: DataFrame, table: str) -> list[Scan]:
    """Execute `df` and return metrics for each file scan whose path contains `table`."""
    df.collect()
    return list(_iter_scans(df._jdf.queryExecution().executedPlan(), table, False))


def _iter_scans(node: Any, table: str, is_shuffled: bool) -> Iterator[Scan]:
    node_type = node.getClass().getSimpleName()
    if (
        node_type == "FileSourceScanExec"
        and table in node.relation().location().rootPaths().toString()
    ):
        files, rows = (
            node.metrics().apply(name).value() for name in ("numFiles", "numOutputRows")
        )
        filters = (
            f"{node.partitionFilters().toString()} {node.dataFilters().toString()}"
        )
        bucket_set = node.optionalBucketSet()
        buckets = bucket_set.get().cardinality() if bucket_set.isDefined() else None
        yield Scan(files, rows, buckets, is_shuffled, filters)
    if node_type == "AdaptiveSparkPlanExec":
        children = [node.executedPlan()]
    elif node_type.endswith("QueryStageExec"):
        children = [node.plan()]
    else:
        children = [node.children().apply(n) for n in range(node.children().size())]
    for child in children:
        yield from _iter_scans(
            child, table, is_shuffled or node_type == "ShuffleExchangeExec"
        )
