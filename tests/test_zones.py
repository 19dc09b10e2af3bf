"""Tests for correlation graph edges and connected components."""

import math
import random

import pytest

from degreewatch.operators.components import component_roots
from degreewatch.operators.correlation import find_correlated_components
from tests.builders import make_df, collect_sorted_rows


def collect_correlated_components(spark, series, min_shared):
    points = [
        (node, slot, float(value))
        for node, values in series.items()
        for slot, value in enumerate(values)
        if value is not None
    ]
    points = make_df(spark, points, "node STRING, slot BIGINT, value DOUBLE")
    groups = make_df(
        spark, [(node, node[0]) for node in series], "node STRING, group_id STRING"
    )
    return collect_sorted_rows(
        find_correlated_components(points, groups, min_shared, 0.8)
    )


def test_edge_requires_min_overlap_nonzero_variance_and_correlation_above_threshold(
    spark,
):
    series = {
        "a1 rising": [1, 2, 3, 4, 5],
        "a2 in step": [2e9 + 1, 2e9 + 2, 2e9 + 3, 2e9 + 5, None],
        "a3 opposed": [5, 4, 3, 2, 1],
        "a4 too few shared": [None, None, 3, 4, 5, 6],
        "b1 rising": [1, 2, 3, 4],
        "b2 exactly at the limit": [1, 3, 2, 4],
        "c1 constant where shared": [1 / 3] * 4 + [7, 8, 9, 9, 9],
        "c2 constant where shared": [0.1] * 4 + [None] * 5 + [7, 8, 9, 9, 9],
    }
    assert collect_correlated_components(spark, series, min_shared=4) == [
        ("a2 in step", "a1 rising")
    ]


@pytest.mark.parametrize("limit", [2, 100], ids=["two passes", "one pass"])
def test_finds_edges_across_all_band_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(
        "degreewatch.operators.correlation.MAX_BANDS_IN_ONE_PASS", limit
    )
    monkeypatch.setattr("degreewatch.operators.correlation.BAND_SIZE", 4)

    def make_sine_wave(cycles, phase):
        return [math.sin(cycles * slot * math.pi / 24 + phase) for slot in range(48)]

    zones = {
        "a core with a tail": [make_sine_wave(1, 0)] * 30
        + [make_sine_wave(1, step / 2) for step in range(1, 7)],
        **{
            f"a pair {cycles}": [make_sine_wave(cycles, 0)] * 2
            for cycles in range(2, 10)
        },
        "b without outsiders": [make_sine_wave(1, 0)] * 20,
    }
    series = {
        f"{zone} {n:02d}": values
        for zone in zones
        for n, values in enumerate(zones[zone])
    }
    expected = [
        (node, f"{node[:-2]}00") for node in sorted(series) if not node.endswith("00")
    ]
    assert collect_correlated_components(spark, series, min_shared=24) == expected


def test_component_root_is_min_node_for_long_shuffled_chains(spark):
    nodes = [f"{i:03d}" for i in range(120)]
    random.Random(4).shuffle(nodes)
    chains = [nodes[:100], nodes[100:118], nodes[118:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        ("self", "self")
    ]
    roots = component_roots(make_df(spark, edges, "node STRING, peer STRING"))
    expected = [(node, min(chain)) for chain in chains for node in sorted(chain)[1:]]
    assert collect_sorted_rows(roots) == sorted(expected)
