"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripyard.llm.batches import checkpointed

# A graph of at most so many edges is followed within one task, in about 50 MB.
FEW_EDGES = 500_000


def roots_of(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of edges ``a[i] - b[i]`` and the smallest node that each reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        # Of two linked roots the larger one moves under the smaller; then every node looks up its new root.
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (up := root[root]).tobytes() != root.tobytes():
            root = up
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return nodes, nodes[root]


def _follow(batches):
    """``(node, root)`` from all edges of a task."""
    batches = [b for b in batches if b.num_rows]
    if batches:
        ends = [np.concatenate([b.column(i).to_numpy(zero_copy_only=False) for b in batches]) for i in (0, 1)]
        kind = batches[0].column(0).type
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x in roots_of(*ends)], names=["node", "root"])


def _relink(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node itself.

    ``upwards``: larger neighbours only (looking both ways along the edges);
    else the smaller neighbours and the node.
    """
    pairs = edges.union(edges.select("low", "high")).toDF("node", "other") if upwards else edges.toDF("node", "other")
    least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    linked = pairs.join(least, "node")
    if upwards:
        made = linked.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        own = least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        made = linked.select(F.col("other").alias("high"), F.col("least").alias("low")).union(own)
    return made.where("high > low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` of every node that has an edge; the root is the smallest node reached.

    ``edges`` has two columns of one ordered type. Stars are grown and merged
    until nothing changes, which takes about as many steps as the logarithm of
    the longest path. Each step is checkpointed; only a row count and a sum of
    hashes reach the driver. A graph of few edges needs no such steps, whose
    many small shuffles would cost far more than the graph: one task follows it.
    """
    a, b = edges.columns
    state = checkpointed(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    mark = None
    while True:
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now[0] <= FEW_EDGES:
            kind = state.schema["low"].dataType
            found = StructType([StructField("node", kind), StructField("root", kind)])
            return checkpointed(state.coalesce(1).mapInArrow(_follow, found))
        if now == mark:
            break
        mark = now
        state = checkpointed(_relink(_relink(state, upwards=True), upwards=False))
    roots = state.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("root"))
    return state.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots)
