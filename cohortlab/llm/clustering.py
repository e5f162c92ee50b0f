"""K-means clustering of embeddings in exact integer arithmetic, by lookup tables.

Every component becomes a small integer, and the vectors are stored once in blocks that
hold, for each dimension, the integers that occur and each vector's place among them. In
every round a block tabulates, for each dimension, occurring integer and centroid, their
squared difference; a distance is then a sum of table entries, one gathered for each
dimension. Only the sums and counts of clusters leave the tasks, so a round moves the same
few rows whatever the number of vectors, and results do not depend on their order.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.plans.storage import materialize

#: Vectors of a block; bounds the memory of a task and the size of its tables.
BLOCK_VECTORS = 8192
#: Integers up to this amount have squared distances that fit in 64 bits.
LARGEST = 2**26


def _usable(vector: Column, size: int, scale: int) -> Column:
    """Whether ``vector`` has ``size`` components, all present, finite and within range."""
    fits = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / scale))
    return (F.size(vector) == size) & fits  # NaN is larger than any number


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors: their ids, and per dimension the integers and each one's code."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_VECTORS):
            part = batch.slice(start, BLOCK_VECTORS)
            ids, vectors = part.column(0), part.column(1)
            columns = vectors.flatten().to_numpy().reshape(len(part), -1).T
            found = [np.unique(column, return_inverse=True) for column in columns]
            codes = np.array([codes for _, codes in found], dtype=np.uint16)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), ids),
                    pa.array([[values.tolist() for values, _ in found]], pa.list_(pa.list_(pa.int64()))),
                    pa.array([codes.tobytes()], pa.binary()),
                ],
                names=["ids", "occurring", "codes"],
            )


def _squared_distances(occurring: list, codes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Of each centroid to each vector of a block, by tables of squared differences."""
    total = np.zeros((len(centroids), codes.shape[1]), dtype=np.int64)
    for values, places, own in zip(occurring, codes, centroids.T):
        table = (own[:, None] - np.array(values, dtype=np.int64)) ** 2
        total += table.take(places, axis=1)
    return total


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple]:
    """(ids, occurring integers, codes, nearest centroid, squared distance) of each block."""
    for k in range(len(batch)):
        occurring = batch.column(1)[k].as_py()
        codes = np.frombuffer(batch.column(2)[k].as_py(), dtype=np.uint16).reshape(len(occurring), -1)
        distances = _squared_distances(occurring, codes, centroids)
        nearest = distances.argmin(axis=0)  # the first of equals
        yield batch.column(0)[k].values, occurring, codes, nearest, distances[nearest, np.arange(len(nearest))]


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; those without vectors stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            for _, occurring, codes, nearest, _ in _assigned(batch, centroids):
                order = np.argsort(nearest, kind="stable")
                held, starts = np.unique(nearest[order], return_index=True)
                counts[held] += np.diff([*starts, len(order)])
                for dimension, (values, places) in enumerate(zip(occurring, codes)):
                    own = np.array(values, dtype=np.int64)[places[order]]
                    totals[held, dimension] += np.add.reduceat(own, starts)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), pa.array(counts[held]), pa.array(totals[held].tolist(), pa.list_(pa.int64()))],
            names=["cluster", "n", "totals"],
        )

    rows = (
        blocks.mapInArrow(sums, "cluster int, n long, totals array<long>")
        .select("cluster", "n", F.posexplode("totals").alias("dimension", "total"))
        .groupBy("cluster", "dimension")
        .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        .collect()  # one row per centroid and dimension
    )
    moved = centroids.copy()
    for row in rows:
        moved[row["cluster"], row["dimension"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    size: int = 64,
    scale: int = 1024,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row per usable vector: its id, ``cluster``, squared ``distance``, the sums of
    distances ``cluster_inertia`` and ``inertia``, and ``centroid_sha256``.

    A component x counts as floor(``scale`` * x). The first centroids are the vectors whose
    ids have the smallest digests together with ``seed``; fewer vectors make fewer clusters.
    Each of ``rounds`` rounds assigns all vectors to their nearest centroid (of equally near ones
    to the smallest number) and moves each centroid to its vectors' rounded-down mean. The
    digest is of the centroid's integers, joined by commas.

    Vectors of another size, with null, NaN or infinite components, or with components too
    large for distances of 64 bits, are left out; null vectors too. Repeated rows and
    ids are kept, null ids as well; other columns are ignored.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    kept = vectors.where(_usable(F.col(vector_col), size, scale)).select(
        F.col(id_col).alias("id"), whole.alias("vector")
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(digest, "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], dtype=np.int64).reshape(len(first), size)
    kind = vectors.schema[id_col].dataType.simpleString()
    blocks = materialize(
        kept.mapInArrow(_blocks, f"ids array<{kind}>, occurring array<array<long>>, codes binary")
    )
    for _ in range(rounds if len(first) else 0):
        centroids = _moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, _, nearest, distances in _assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(nearest, pa.int32()), pa.array(distances)], names=["id", "cluster", "distance"]
                )

    placed = materialize(blocks.mapInArrow(assign, f"id {kind}, cluster int, distance long"))
    inertia = {row[0]: row[1] for row in placed.groupBy("cluster").agg(F.sum("distance")).collect()}
    described = [
        (k, inertia[k], sum(inertia.values()), sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
        for k, centroid in enumerate(centroids)
        if k in inertia
    ]
    summary = vectors.sparkSession.createDataFrame(
        described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return placed.join(F.broadcast(summary), "cluster").select(  # one row per cluster
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
