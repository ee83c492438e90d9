"""Connected components by iterative local contraction.

Each pass sorts the edges and splits them into bounded chunks, so a node's neighbors are co-located
while a high-degree node can span multiple chunks. Each component within a chunk is contracted to
its minimum node ID. The next pass only has to connect the roots that share a node.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.plans.graphs import symmetrize_edges, relabel_nodes
from tillscope.plans.lineage import ScratchTables, materialize

SLICE_EDGES = 1_000_000


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's component. Nodes are indexed from 0."""
    roots = np.arange(size)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= size:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _contract_edges(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in _rebatch(batches, size):
        endpoints = np.concatenate([edges["source"], edges["target"]])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = find_component_roots(len(nodes), *np.split(node_indices, 2))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def connected_components(edges: DataFrame, chunk_size: int = SLICE_EDGES) -> DataFrame:
    """Assign a component ``label`` to each ``node`` with a ``source``-``target`` edge to another.

    The label is the component's minimum node ID. A task holds about ``chunk_size`` edges at a time.
    """
    source = F.col("source").cast("long")
    target = F.col("target").cast("long")
    with ScratchTables() as scratch:
        edges = scratch.table(edges.select(source, target).filter(source != target))
        mappings = []
        while edge_count := edges.count():
            roots = scratch.table(
                symmetrize_edges(edges)
                .repartitionByRange(
                    2 * edge_count // chunk_size + 1, "source", "target"
                )
                .sortWithinPartitions("source", "target")
                .mapInArrow(
                    partial(_contract_edges, chunk_size), "node bigint, root bigint"
                )
                .groupBy("node")
                .agg(F.min("root").alias("label"), F.collect_set("root").alias("roots"))
            )
            mappings.append(roots.select("node", "label"))
            root_edges = roots.select(F.explode("roots"), "label").toDF(
                "source", "target"
            )
            edges = scratch.replace(
                edges, root_edges.filter(source != target).distinct()
            )

        # Compose the mappings from smallest to largest, so that the largest is joined only once.
        labels = mappings.pop() if mappings else edges.toDF("node", "label")
        for mapping in reversed(mappings):
            labels = relabel_nodes(mapping, "label", labels)
        return materialize(labels)
