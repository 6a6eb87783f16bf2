"""Clustering of vectors around centroids by Orchard's search, in whole numbers.

Each centroid has a list of the others, nearest first. A vector starts at some
centroid and goes along that centroid's list; as soon as one lies closer, it
goes on with that one's list. Centroids met before are passed over. By the
triangle inequality nothing closer can follow once the list is strictly beyond
twice the distance found, so the nearest centroid is exact, ties included,
mostly without looking at all of them. All vectors of a batch search in step.

Components are scaled and rounded down to whole numbers first, so sums, means
and distances are exact and do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard.llm.batches import checkpointed, free_prefix

SIZE = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1
# Whole components stay below this, so that a squared distance of 64 of them fits into a long.
LARGEST = 1 << 27
BATCH = 8192


def usable(vector: str, size: int = SIZE, scale: int = SCALE) -> Column:
    """Whether a vector has ``size`` components, none null, NaN, infinite or too large for exact sums."""
    whole = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) == size) & whole, F.lit(False))


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid the others by distance, and those squared distances."""
    apart = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
    np.fill_diagonal(apart, -1)  # itself first, even if others are equal
    order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
    return order, np.take_along_axis(apart, order, axis=1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (of equal ones the smallest) and the squared distance."""
    order, apart = neighbour_lists(centroids)
    at = np.zeros(len(vectors), np.int64)
    best = ((vectors - centroids[0]) ** 2).sum(axis=1)
    place = np.zeros(len(vectors), np.int64)
    seen = np.zeros((len(vectors), len(centroids)), bool)
    seen[:, 0] = True
    active = np.arange(len(vectors) if len(centroids) > 1 else 0)
    while len(active):
        here, step = at[active], place[active]
        # Squared: beyond twice the distance is beyond four times its square.
        going = apart[here, step] <= 4 * best[active]
        active, here, step = active[going], here[going], step[going]
        other = order[here, step]
        place[active] += 1
        new = ~seen[active, other]
        looking, other = active[new], other[new]
        seen[looking, other] = True
        distance = ((vectors[looking] - centroids[other]) ** 2).sum(axis=1)
        closer = (distance < best[looking]) | ((distance == best[looking]) & (other < at[looking]))
        moved = looking[closer]
        at[moved], best[moved], place[moved] = other[closer], distance[closer], 0
        active = active[place[active] < order.shape[1]]
    return at, best


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _pieces(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            yield batch.slice(start, BATCH)


def _sums(centroids: np.ndarray):
    """Per cluster the number and the sums of a task's vectors."""

    def run(batches):
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in _pieces(batches):
            vectors = _matrix(batch.column(0), centroids.shape[1])
            at, _ = nearest(vectors, centroids)
            counts += np.bincount(at, minlength=len(centroids))
            for cluster in np.unique(at):
                sums[cluster] += vectors[at == cluster].sum(axis=0)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), pa.array(counts[found]), pa.array(sums[found].tolist(), pa.list_(pa.int64()))],
            names=["cluster", "members", "sums"],
        )

    return run


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the mean of its vectors, rounded down; one without any stays.

    Tasks send one row per cluster. Spark adds the sums up as decimals, which do not overflow.
    """
    size = centroids.shape[1]
    partial = vectors.select("whole").mapInArrow(_sums(centroids), "cluster long, members long, sums array<long>")
    totals = partial.groupBy("cluster").agg(
        F.sum("members").alias("members"),
        F.array(*(F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(size))).alias("sums"),
    )
    centroids = centroids.copy()
    for row in totals.collect():  # as many rows as there are centroids
        centroids[row.cluster] = [int(total) // row.members for total in row.sums]
    return centroids


def clusters(
    table: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    n_clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    size: int = SIZE,
    scale: int = SCALE,
    seed: int = SEED,
) -> tuple[DataFrame, list[list[int]]]:
    """``(members, centroids)``: the table's usable vectors with ``cluster`` and squared ``distance``.

    A vector is scaled by ``scale`` and rounded down. Left out are vectors that
    are null, have another size, or hold a component that is null, not finite
    or beyond two million. The first centroids are the vectors with the smallest
    digests of seed and key (equal keys: the smallest vector); with fewer
    vectors than ``n_clusters`` there are as many centroids as vectors, with
    none the result is empty. Other columns pass through, but for those named
    ``cluster`` and ``distance``.
    """
    table = table.drop("cluster", "distance")
    own = free_prefix(table) + "whole"
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    table = table.where(usable(vector, size, scale)).withColumn(own, whole)
    vectors = table.select(F.col(own).alias("whole"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    first = table.select(F.col(own).alias("whole"), digest.alias("digest")).orderBy("digest", "whole").limit(n_clusters)
    centroids = np.array([row.whole for row in first.collect()], np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(vectors, centroids)

    def run(batches):
        for batch in _pieces(batches):
            at, distance = nearest(_matrix(batch.column(own), size), centroids)
            columns = [*batch.columns, pa.array(at.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "cluster", "distance"])

    schema = StructType([*table.schema.fields, *StructType.fromDDL("cluster int, distance long")])
    return table.mapInArrow(run, schema).drop(own), centroids.tolist()


def with_inertia(members: DataFrame) -> DataFrame:
    """Add the distances summed over each row's cluster (``cluster_inertia``) and over all (``inertia``)."""
    members = checkpointed(members.drop("cluster_inertia", "inertia"))
    per_cluster = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    if not per_cluster:
        none = F.lit(None).cast("long")
        return members.withColumns({"cluster_inertia": none, "inertia": none})
    # One entry per centroid.
    sums = F.create_map(*(F.lit(x) for row in per_cluster for x in (row.cluster, row.cluster_inertia)))
    total = F.lit(sum(row.cluster_inertia for row in per_cluster)).cast("long")
    return members.withColumns({"cluster_inertia": sums[F.col("cluster")].cast("long"), "inertia": total})
