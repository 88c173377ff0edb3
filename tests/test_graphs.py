import pytest

from pitchside.core.graphs import connected_components
from tests.compare import rows


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_handles_chain_star_and_degenerate_edges(
    spark, links_per_task
):
    edges = [(n, n + 1) for n in range(300)] + [(-1, -n) for n in range(2, 100)]
    edges += [(500, 501), (501, 500), (600, 600), (700, None)]
    labels = rows(
        connected_components(
            spark.createDataFrame(edges, "a int, b int"), links_per_task
        )
    )
    components = {
        label: [node for node, node_label in labels if node_label == label]
        for _, label in labels
    }
    assert sorted(components.values()) == [
        list(range(-99, 0)),
        list(range(301)),
        [500, 501],
    ]
    assert all(label in nodes for label, nodes in components.items())
