"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. Each iteration roughly halves path
lengths and never adds edges. The graph converges to one star per component, rooted at its smallest node. Between
iterations, edges are contracted locally within each partition and converged stars are removed from the working set,
so only the few long paths need many iterations.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate.operators.groups import with_group_aggregate
from eventgate.operators.joins import lookup
from eventgate.operators.stacking import union
from eventgate.session import materialize

MAX_EDGES_PER_TASK = 1_000_000
# Maximum number of Arrow batches a task contracts at a time, which bounds its memory usage.
_BATCHES_PER_CHUNK = 100


def connected_components(
    pairs_df: DataFrame, edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Given a two-column edge list, return each connected ``node`` with the smallest node of its ``component``."""
    oriented_df = pairs_df.select(
        F.greatest(*pairs_df.columns).alias("high"),
        F.least(*pairs_df.columns).alias("low"),
    )
    edges_df = oriented_df.filter(F.col("high") != F.col("low")).distinct()
    converged_dfs = []
    while True:
        edges_df = materialize(_contract_edges(edges_df, edges_per_task))
        if _unconverged_nodes(edges_df).isEmpty():
            break
        flagged_df = lookup(edges_df, materialize(_unconverged_roots(edges_df)), "low")
        converged_dfs.append(
            flagged_df.filter(F.col("unsettled").isNull()).select("high", "low")
        )
        edges_df = _small_star(
            _large_star(
                materialize(flagged_df.filter("unsettled").select("high", "low"))
            )
        )
    stars_df = union([*converged_dfs, edges_df])
    return stars_df.union(
        stars_df.select(F.col("low").alias("high"), "low").distinct()
    ).toDF("node", "component")


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a local union-find forest, where ``roots`` maps each node to its component's smallest node."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    high_to_low = F.struct(F.col("high").alias("node"), F.col("low").alias("neighbour"))
    low_to_high = F.struct(F.col("low").alias("node"), F.col("high").alias("neighbour"))
    return edges_df.select(F.inline(F.array(high_to_low, low_to_high)))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours_df = with_group_aggregate(
        _symmetrize_edges(edges_df),
        "node",
        F.min("neighbour").alias("smallest"),
        "neighbour",
    )
    larger_df = neighbours_df.filter(F.col("neighbour") > F.col("node"))
    return larger_df.select(
        F.col("neighbour").alias("high"), F.least("node", "smallest").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    neighbours_df = with_group_aggregate(
        edges_df, "high", F.min("low").alias("smallest"), "low"
    )
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return neighbours_df.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes with a smaller neighbour and a degree above one. A converged star has no such nodes."""
    has_smaller_neighbour = F.bool_or(F.col("neighbour") < F.col("node"))
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg((has_smaller_neighbour & (F.count("*") > 1)).alias("unsettled"))
    )
    return nodes_df.filter("unsettled")


def _unconverged_roots(edges_df: DataFrame) -> DataFrame:
    """Return unconverged nodes and their smaller neighbours, covering the ``low`` endpoint of every unconverged edge.

    The join is not skewed: after contraction, a node is the ``high`` endpoint of at most one edge per chunk.
    """
    nodes_df = _unconverged_nodes(edges_df)
    smaller_df = edges_df.join(
        nodes_df.withColumnRenamed("node", "high"), "high"
    ).select("low", "unsettled")
    return smaller_df.union(nodes_df).distinct()


def _contract_edges(edges_df: DataFrame, edges_per_task: int) -> DataFrame:
    """Coalesce towards ``edges_per_task`` edges per partition, whatever the last shuffle left, and contract locally."""
    edges_df = materialize(edges_df)
    n_partitions = edges_df.count() // edges_per_task + 1
    return (
        edges_df.coalesce(n_partitions)
        .mapInArrow(_local_components, edges_df.schema)
        .distinct()
    )


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk's edges with one edge from each non-root node to the smallest node of its local component."""
    for chunk in itertools.batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        nodes = pc.unique(
            pa.chunked_array(edges["high"].chunks + edges["low"].chunks)
        ).sort()
        high, low = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
        )
        roots = union_components(np.arange(len(nodes)), high, low)
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(non_roots), nodes.take(roots[non_roots])], schema=edges.schema
        )
