"""Compare graph algorithms with single-machine references, with edges spread over many tasks."""

import random
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

from paykiln.operators import graph
from paykiln.storage.scratch import new_scratch_path
from tests.comparing import SMALL_PARTITION_SETTINGS, assert_rows_equal, collect_rows


def test_connected_components_on_chain_hub_and_random_edges(
    spark, settings, monkeypatch
):
    settings(
        SMALL_PARTITION_SETTINGS
        | {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    )
    monkeypatch.setattr(graph, "BATCHES_PER_BLOCK", 2)
    monkeypatch.setattr(graph, "EDGES_PER_TASK", 32)
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(600)]
    edges += [(-(2**62), -node) for node in range(1, 400)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1400, 1800)) for _ in range(300)
    ]
    rng.shuffle(edges)

    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame(
        [*edges, *edges[:50], (5000, 5000)], "a long, b long"
    )
    rows = collect_rows(graph.connected_components(edges_df))
    nodes_by_component = defaultdict(set)
    for node, component in rows:
        nodes_by_component[component].add(node)
    assert len(rows) == len(expected)
    assert set(map(frozenset, nodes_by_component.values())) == set(expected.values())
    assert all(
        component_id in members for component_id, members in nodes_by_component.items()
    )


def test_empty_graph_has_no_components(spark):
    assert (
        graph.connected_components(spark.createDataFrame([], "a long, b long")).count()
        == 0
    )


def test_finds_nearest_source_and_breaks_ties_by_smallest_id(spark):
    chain = [(node + step, f"link {node}") for node in range(10) for step in (0, 1)]
    hub = [(node, "hub") for node in (9, *range(100, 140))]
    links_df = spark.createDataFrame(
        [*chain, *hub, (50, "apart"), (51, "apart")], "node long, hub string"
    )
    nearest_df = graph.find_nearest_sources(
        links_df, spark.createDataFrame([(10,), (0,)], "node long")
    )
    expected = [(node, *min((node, 0), (10 - node, 10))) for node in range(11)]
    assert_rows_equal(
        nearest_df, expected + [(node, 2, 10) for node in range(100, 140)]
    )


def test_find_nearest_sources_cleans_up_intermediate_links(spark):
    scratch_dir = Path(urlparse(new_scratch_path(spark, "probe")).path).parent
    paths_before = set(scratch_dir.glob("links-*"))
    links_df = spark.createDataFrame(
        [(1, "a"), (2, "a"), (2, "b"), (3, "b")], "node long, hub string"
    )
    nearest_df = graph.find_nearest_sources(
        links_df, spark.createDataFrame([(1,)], "node long")
    )
    assert set(scratch_dir.glob("links-*")) == paths_before
    assert_rows_equal(nearest_df, [(1, 0, 1), (2, 1, 1), (3, 2, 1)])
