"""Connected components by star contraction.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which converge in few iterations even on long chains. Between
iterations, each task also contracts the edges within its own partition.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from marketlens.operators.frames import materialize

EDGES_PER_TASK = 500_000
BATCHES_PER_CONTRACTION = 100

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its connected component.

    `edges` must have two non-null columns of the same type, and is read twice. Root nodes have no output row.
    """
    src, dst = edges.columns
    directed_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    # The edge count never grows, and larger partitions allow more local contraction.
    num_partitions = edges.count() // EDGES_PER_TASK + 1
    while True:
        directed_edges = (
            directed_edges.where(col("node") != col("root"))
            .distinct()
            .coalesce(num_partitions)
        )
        directed_edges = materialize(
            directed_edges.mapInArrow(_contract_edges, directed_edges.schema)
        )
        if _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _small_star(materialize(_large_star(directed_edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    )
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    new_src = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return edges.join(min_neighbours, "node").select(
        new_src.alias("node"), col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.where((col("points") == 1) & (col("links") > 1)).isEmpty()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars in bounded chunks, preserving connectivity."""
    while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(chunk)
        nodes = pc.unique(
            pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
        ).sort()
        src, dst = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
        roots = np.arange(len(nodes))
        while (roots[src] != roots[dst]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[src], roots[dst]),
                np.minimum(roots[src], roots[dst]),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(leaves), nodes.take(roots[leaves])], schema=edges.schema
        )
