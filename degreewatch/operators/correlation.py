"""Find connected components of strongly correlated series without materializing all pairs.

Each group is hash-partitioned into bands of about ``BAND_SIZE`` series. A task compares two bands
(a tile) with a few matrix products and returns only a spanning forest, at most one edge per series,
so its memory is bounded regardless of group size.

For groups with many bands, a first pass compares each band only with itself and with band 0. This
takes linear time and merges most of the group into one component. A second pass compares only the
series outside that component with all others, which makes the result exact. An index cannot give
an exact result, because each pair is correlated over its own set of shared slots.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, expr, size, struct

from degreewatch.operators.balance import lookup_join
from degreewatch.operators.components import component_roots
from degreewatch.session import materialize

BAND_SIZE = 1024
MAX_BANDS_IN_ONE_PASS = 12

_SLOTS_PER_PRODUCT = 2048
_TOLERANCE = 1e-12

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_correlated_components(
    series: DataFrame, groups: DataFrame, min_shared_slots: int, min_correlation: float
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no row.

    Args:
        series: One row per ``node`` and ``slot`` with its ``value``.
        groups: One row per ``node`` with its ``group_id``. Nodes are compared only within a group.
        min_shared_slots: Minimum number of slots that a pair must share.
        min_correlation: Exclusive lower bound on the Pearson correlation over the shared slots.
    """
    points = (
        series.groupBy("node")
        .agg(collect_list(struct("slot", "value")).alias("points"))
        .where(size("points") >= min_shared_slots)
    )

    def compute_tile_edges(tile: pa.Table) -> pa.Table:
        return _compute_spanning_edges(tile, min_shared_slots, min_correlation)

    def build_edges(points: DataFrame, banded: DataFrame) -> DataFrame:
        return (
            points.join(banded, "node")
            .selectExpr(
                "group_id", "node", "points", "band", "explode(partners) AS partner"
            )
            .selectExpr(
                "*", "least(band, partner) AS low", "greatest(band, partner) AS high"
            )
            .groupBy("group_id", "low", "high")
            .applyInArrow(compute_tile_edges, "node STRING, peer STRING")
        )

    band_counts = groups.groupBy("group_id").agg(
        expr(f"ceil(count(*) / {BAND_SIZE}) AS bands")
    )
    members = lookup_join(groups, band_counts.where("bands > 1"), ["group_id"]).fillna(
        {"bands": 1}
    )
    large_group_members = members.where(col("bands") > MAX_BANDS_IN_ONE_PASS)
    if large_group_members.isEmpty():
        return component_roots(build_edges(points, _assign_first_pass_bands(members)))

    points = materialize(points)
    roots = component_roots(build_edges(points, _assign_first_pass_bands(members)))
    second_pass_edges = build_edges(
        points, _assign_second_pass_bands(large_group_members, roots)
    )
    return component_roots(
        second_pass_edges.unionByName(roots.withColumnRenamed("root", "peer"))
    )


def _assign_first_pass_bands(members: DataFrame) -> DataFrame:
    """Add each node's ``band`` and ``partners``, the bands to compare it with."""
    compares_all = f"band = 0 OR bands <= {MAX_BANDS_IN_ONE_PASS}"
    return members.withColumn("band", expr("pmod(xxhash64(node), bands)")).withColumn(
        "partners", expr(f"IF({compares_all}, sequence(0, bands - 1), array(0, band))")
    )


def _assign_second_pass_bands(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Reassign bands so that each group's largest component is not compared with itself."""
    labelled = members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    largest_components = (
        labelled.groupBy("group_id", "root")
        .count()
        .groupBy("group_id")
        .agg(
            expr("max_by(root, count) AS core"),
            expr(f"ceil(max(count) / {BAND_SIZE}) AS core_bands"),
            expr(f"ceil((sum(count) - max(count)) / {BAND_SIZE}) AS outer_bands"),
        )
    )
    return (
        lookup_join(labelled, largest_components, ["group_id"])
        .where("outer_bands > 0")
        .selectExpr(
            "group_id",
            "node",
            """IF(root = core, outer_bands + pmod(xxhash64(node), core_bands),
                               pmod(xxhash64(node), outer_bands)) AS band""",
            "sequence(0, outer_bands + IF(root = core, 0, core_bands) - 1) AS partners",
        )
    )


def _compute_spanning_edges(
    tile: pa.Table, min_shared_slots: int, min_correlation: float
) -> pa.Table:
    """Correlate a tile's two bands, which may be the same, and return node-to-root edges."""
    band = tile["band"].to_numpy()
    left = np.flatnonzero(band == tile["low"].to_numpy())
    right = np.flatnonzero(band == tile["high"].to_numpy())
    points = tile["points"].combine_chunks()
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = _compute_pairwise_moments(
        points, left, right
    )

    scaled_var_x = n * sum_xx - sum_x**2
    scaled_var_y = n * sum_yy - sum_y**2
    both_vary = (scaled_var_x > _TOLERANCE * n * sum_xx) & (
        scaled_var_y > _TOLERANCE * n * sum_yy
    )
    threshold = (min_correlation + _TOLERANCE) * np.sqrt(
        np.abs(scaled_var_x * scaled_var_y)
    )
    correlated = n * sum_xy - sum_x * sum_y > threshold
    adjacency = np.zeros((len(tile), len(tile)), dtype=bool)
    adjacency[np.ix_(left, right)] = (n >= min_shared_slots) & both_vary & correlated

    nodes = tile["node"].to_numpy()
    roots = _roots(adjacency | adjacency.T, np.argsort(nodes))
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    return pa.table(
        {
            "node": tile["node"].take(non_roots),
            "peer": tile["node"].take(roots[non_roots]),
        }
    )


def _compute_pairwise_moments(
    points: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return n and the sums of x, y, x^2, y^2 and xy over each left/right pair's shared slots."""
    series_idx = points.value_parent_indices().to_numpy()
    slots, slot_idx = np.unique(
        points.flatten().field("slot").to_numpy(), return_inverse=True
    )
    values = points.flatten().field("value").to_numpy()
    # Centre each series on its median for numerical stability. Correlations are unaffected.
    lengths = np.bincount(series_idx)
    medians = values[np.lexsort((values, series_idx))][
        np.cumsum(lengths) - (lengths + 1) // 2
    ]
    values = values - medians[series_idx]

    moments = np.zeros((6, len(left), len(right)))
    for start in range(0, len(slots), _SLOTS_PER_PRODUCT):
        width = min(_SLOTS_PER_PRODUCT, len(slots) - start)
        in_chunk = (slot_idx >= start) & (slot_idx < start + width)
        present, dense = np.zeros((2, len(points), width))
        present[series_idx[in_chunk], slot_idx[in_chunk] - start] = 1
        dense[series_idx[in_chunk], slot_idx[in_chunk] - start] = values[in_chunk]
        x = dense[left]
        has_x = present[left]
        y = dense[right].T
        has_y = present[right].T
        factors = [
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        ]
        for moment, (left_factor, right_factor) in zip(moments, factors):
            moment += left_factor @ right_factor
    return moments


def _roots(adjacency: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each vertex's root: the vertex in its component that comes first in ``order``."""
    roots = np.full(len(adjacency), -1)
    for root in order:
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
