"""Group linked near-duplicates into connected components."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallystar.llm.arrays import Batches
from tallystar.operators.components import with_component

EDGES_SCHEMA = "high bigint, low bigint"
LINKS_PER_TASK = 500_000


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node from 0 to ``size`` - 1."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root id to the smallest id in its connected component."""
    ids, node_indices = np.unique(np.append(left, right), return_inverse=True)
    root_ids = ids[find_component_roots(len(ids), *np.split(node_indices, 2))]
    return pa.record_batch(
        {"high": ids[ids != root_ids], "low": root_ids[ids != root_ids]}
    )


def with_component_id(df: DataFrame, node: str, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id reachable from ``node`` via the materialized ``links``.

    Each task first applies path compression to bounded batches of edges, which avoids most
    iterations of the distributed connected components algorithm.
    """
    max_edges = LINKS_PER_TASK

    def compress_paths(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer, n_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            if (n_edges := n_edges + len(batch)) >= max_edges:
                yield to_star_edges(*pa.concat_batches(buffer).columns)
                buffer, n_edges = [], 0
        if buffer:
            yield to_star_edges(*pa.concat_batches(buffer).columns)

    edges = links.select("high", "low").coalesce(
        max(1, math.ceil(links.count() / max_edges))
    )
    return with_component(
        df, node, edges.mapInArrow(compress_paths, EDGES_SCHEMA), "component_id"
    )
