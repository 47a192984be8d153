"""Distributed connected components of a graph stored as an edge table."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.frames import prepare_lookup, checkpoint_to_storage

EDGE_SCHEMA = "node long, parent long"
# Number of Arrow batches of edges that a task contracts at once.
_BATCHES_PER_CONTRACTION = 64


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Reduce each connected component to a star, with one edge from every other node to its minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"node": nodes[non_roots], "parent": nodes[roots[non_roots]]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per node with its component's minimum node as ``parent``, omitting the minimum nodes themselves.

    ``edges`` has the columns ``node`` and ``parent``, with ``parent < node``. Two steps alternate until only stars
    remain: each edge is redirected to its parent's minimum neighbor, then each task contracts the edges of its nodes.
    The number of iterations is logarithmic in the component size (Kiveris et al., 2014). Skew from high-degree nodes is
    handled by partial aggregation and by a join that adaptive query execution can split.
    """
    while True:
        edges = checkpoint_to_storage(edges)
        endpoints = edges.select("node", "parent", F.lit(1).alias("n_parents"))
        endpoints = endpoints.union(edges.select("parent", F.lit(None), F.lit(0)))
        node_stats = endpoints.groupBy("node").agg(
            F.min("parent").alias("least"),
            F.sum("n_parents").alias("n_parents"),
            F.count("*").alias("degree"),
        )
        unconverged = node_stats.filter("n_parents > 0 AND degree > 1").select(
            F.col("node").alias("parent"), "least"
        )
        if not (n_unconverged := unconverged.count()):
            return edges
        redirected = edges.join(
            prepare_lookup(unconverged, n_unconverged), "parent", "left"
        )
        redirected = redirected.select(
            "node", F.coalesce("least", "parent").alias("parent")
        )
        # Also contract before the shuffle, so a node with many parents keeps only a few of them per task.
        partitioned = (
            redirected.mapInArrow(_contract_edges, EDGE_SCHEMA)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        edges = partitioned.mapInArrow(_contract_edges, EDGE_SCHEMA)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges in bounded chunks.

    The edge of each chunk's maximum node is carried over to the next chunk, where that node may have more edges.
    """
    batches, carryover = iter(batches), []
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        star_edges = to_star_edges(
            *(
                np.concatenate([batch[i].to_numpy() for batch in carryover + chunk])
                for i in (0, 1)
            )
        )
        yield from star_edges[:-1].to_batches()
        carryover = star_edges[-1:].to_batches()
    yield from carryover
