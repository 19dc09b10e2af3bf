"""Connected components for similarity graphs in which most components are very small."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from degreewatch.operators.components import component_roots
from degreewatch.session import materialize

LINKS_PER_TASK = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` should already be materialized. It is counted and split evenly into partitions of up
    to ``LINKS_PER_TASK`` edges, and each task contracts its partition to star graphs. If there are
    multiple partitions, distributed passes then merge their stars.
    """
    n_partitions = 1 + edges.count() // LINKS_PER_TASK
    stars = edges.repartition(n_partitions).mapInArrow(
        _contract_to_stars, "node BIGINT, peer BIGINT"
    )
    return (
        component_roots(stars)
        if n_partitions > 1
        else materialize(stars.toDF("node", "root"))
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    yield pa.record_batch({"node": nodes, "peer": nodes[parent]}).filter(
        nodes != nodes[parent]
    )
