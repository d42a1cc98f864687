"""Group vectors around centroids in exact integer arithmetic.

Each vector keeps its dot product with every centroid. When centroids move,
only the products of components that changed are added, and the distances
follow from the products and the vectors' lengths. As all numbers are whole,
nothing is lost however often products are updated, and the result does not
depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.workspace import workspace_root

DIMENSIONS, CENTROIDS, ROUNDS, SEED = 64, 8, 10, 3
#: Components are multiplied by this and rounded down to whole numbers.
SCALE = 1024
#: Below this, squared distances of up to 64 components are exact in 64 bits.
_LARGEST = 1 << 27
#: Lineage is cut after so many rounds, so that a lost executor costs at most these.
_CHECKPOINT_EVERY = 6
_STATE = "vec_id long, x array<int>, length long, products array<long>, cluster int, distance long"


def whole_numbers(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``x``, the scaled whole components, of every usable vector.

    Usable are vectors with exactly ``dimensions`` components, none of them
    null, infinite or NaN. Components of 131,072 or more stop the job: their
    distances would not be exact.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))

    def scaled(v: Column) -> Column:
        fits = F.abs(v) < _LARGEST / SCALE
        return F.when(fits, F.floor(v * F.lit(float(SCALE))).cast("int")).otherwise(F.raise_error(F.lit("component too large for exact distances")).cast("int"))

    usable = vectors.where((F.size("embedding") == dimensions) & F.coalesce(finite, F.lit(False)))
    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(values, scaled).alias("x"))


def _moved(changes: np.ndarray, lengths: np.ndarray):
    """Update products by the centroids' changes and assign vectors to the nearest centroid."""
    count, dimensions = changes.shape

    def matrix(column: pa.Array, width: int) -> np.ndarray:
        return column.flatten().to_numpy().astype(np.int64).reshape(-1, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, products = matrix(batch["x"], dimensions), matrix(batch["products"], count)
            for number, change in enumerate(changes):
                at = np.flatnonzero(change)
                products[:, number] += x[:, at] @ change[at]
            distances = batch["length"].to_numpy()[:, None] - 2 * products + lengths
            nearest = distances.argmin(axis=1)  # the first of equally near ones
            offsets = np.arange(0, products.size + 1, count, dtype=np.int32)
            columns = [
                batch["vec_id"], batch["x"], batch["length"], pa.ListArray.from_arrays(offsets, products.ravel()),
                pa.array(nearest.astype(np.int32)), pa.array(distances[np.arange(len(x)), nearest]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "x", "length", "products", "cluster", "distance"])

    return run


def cluster(
    vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED, dimensions: int = DIMENSIONS
) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id, cluster, distance`` (squared) of every usable vector, and the final centroids.

    The first centroids are the vectors with the smallest hash of seed and
    id. In each round every vector joins the nearest centroid (the first of
    equally near ones), and each centroid with vectors moves to the rounded
    down mean of their components. Repeated rows count each time. With fewer
    vectors than centroids there are fewer centroids, with none an empty
    result. Other columns are not used.
    """
    spark = vectors.sparkSession
    workspace_root(spark)
    x = whole_numbers(vectors, dimensions)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([row.x for row in x.orderBy(drawn, "x").limit(count).collect()], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), []
    nothing = F.lit(0).cast("long")
    state = x.select(
        "vec_id", "x", F.aggregate("x", nothing, lambda total, v: total + v.cast("long") * v).alias("length"),
        F.array_repeat(nothing, len(centroids)).alias("products"),
    )
    known, kept = np.zeros_like(centroids), []
    for turn in range(rounds + 1):
        state = state.mapInArrow(_moved(centroids - known, (centroids**2).sum(axis=1)), _STATE)
        state = state.checkpoint() if turn % _CHECKPOINT_EVERY == _CHECKPOINT_EVERY - 1 else state.persist()
        kept.append(state)
        known = centroids
        if turn < rounds:
            centroids = _means(state, centroids)
            if len(kept) > 1:
                kept.pop(0).unpersist()
            if (centroids == known).all():
                break
    found = state.select("vec_id", "cluster", "distance").checkpoint()
    for old in kept:
        old.unpersist()
    return found, centroids.tolist()


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors; those without any stay."""
    sums = [F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for row in state.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        moved[row[0]] = [total // row[1] for total in row[2:]]
    return moved


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every usable vector of the ``embeddings`` table."""
    found, centroids = cluster(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    inertia = {row[0]: row[1] for row in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    rows = [(number, total, sum(inertia.values()), digests[number]) for number, total in inertia.items()]
    described = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
