"""K-means over whole-number vectors that compares a vector with few centroids.

A vector's distances to a few pivots are measured once and kept.  Together with the
pivots they span a simplex, whose apex gets as many coordinates as there are pivots.  Two
vectors are at least as far apart as their apexes, and at most as far as one apex is from
the other's mirror image behind the pivots.  These bounds rule out most centroids; the
rest are compared in whole numbers, so rounding never decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.tables import stored

FLATTEST = 1e-3        # least height of a pivot over the earlier ones, as part of its distance
RESULT = ("id long, cluster int, distance long, cluster_inertia long, inertia long, "
          "centroid_sha256 string")
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows to one point."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


class PivotSimplex:
    """Coordinates of vectors by their distances to pivots, and bounds on their distances.

    Pivots that (nearly) lie in the plane of earlier ones are left out, as they add
    nothing but rounding.
    """

    def __init__(self, pivots: np.ndarray):
        self.pivots, edges = pivots[:1], np.zeros((0, 0))
        self.undo = edges
        for pivot in pivots[1:]:
            place = self.places(pivot[None])[0]
            far = np.sqrt(place @ place)
            if place[-1] > FLATTEST * far:
                size = len(self.pivots)
                edges = np.pad(edges, ((0, 1), (0, 1)))
                edges[size - 1] = place
                self.pivots, self.undo = np.vstack([self.pivots, pivot]), np.linalg.inv(edges)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector: its place in the pivots' plane, then its height over it."""
        first, *others = [squared_distances(vectors, p).astype(float) for p in self.pivots]
        sides = [float(squared_distances(p[None], self.pivots[0])[0]) for p in self.pivots[1:]]
        flat = np.stack([(first + side - other) / 2 for side, other in zip(sides, others)], axis=1) \
            @ self.undo.T if others else np.zeros((len(vectors), 0))
        height = np.sqrt(np.maximum(0, first - np.einsum("ij,ij->i", flat, flat)))
        return np.column_stack([flat, height])

    def possible(self, places: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Mask (vector, centroid): the bounds allow that centroid to be the nearest.

        ``centroids`` are places too.  What rounding may have moved the bounds is added
        to them, so a nearest centroid is never ruled out.
        """
        flat = np.stack([np.einsum("ij,ij->i", d, d) for c in centroids[:, :-1]
                         for d in [places[:, :-1] - c]], axis=1)
        low = flat + (places[:, -1:] - centroids[:, -1]) ** 2
        high = flat + (places[:, -1:] + centroids[:, -1]) ** 2
        reach = max(np.einsum("ij,ij->i", p, p).max(initial=0) for p in (places, centroids))
        moved = 1e-14 * reach * (1 + np.abs(self.undo).sum())
        slack = 4 * np.sqrt(reach) * (moved + np.sqrt(2 * np.sqrt(reach) * moved + 1e-14 * reach))
        return low <= high.min(axis=1, keepdims=True) + slack


def nearest(vectors: np.ndarray, centroids: np.ndarray, possible: np.ndarray,
            measured: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest ``possible`` centroid of each vector (ties: the smaller), and
    the squared distance.

    With ``measured`` false, a vector with only one possible centroid is not compared and
    its distance is meaningless.
    """
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    found = possible.argmax(axis=1)
    compared = np.ones(len(vectors), bool) if measured else possible.sum(axis=1) > 1
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number] & compared)
        distance = squared_distances(vectors[rows], centroid)
        closer = distance < best[rows]
        best[rows[closer]], found[rows[closer]] = distance[closer], number
    return found, best


def whole_vectors(table: DataFrame, id_column: str, vector_column: str, dimensions: int,
                  scale: int) -> DataFrame:
    """(id, vector): components times ``scale``, rounded down to whole numbers.

    Vectors of another length, and those with a null, NaN or infinite component, are left out.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return table.where((F.size(vector) == dimensions) & finite).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _placed(simplex: PivotSimplex) -> Step:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["vector"])
            places = simplex.places(vectors)
            offsets = np.arange(0, places.size + 1, places.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vector"], pa.ListArray.from_arrays(offsets, places.ravel())],
                ["id", "vector", "place"])
    return place


def _possible(batch: pa.RecordBatch, simplex: PivotSimplex | None, centroids: np.ndarray) -> np.ndarray:
    if simplex is None:
        return np.ones((len(batch), len(centroids)), bool)
    return simplex.possible(_matrix(batch["place"]), simplex.places(centroids))


def _summed(simplex: PivotSimplex | None, centroids: np.ndarray) -> Step:
    """Per task, the vectors of each cluster added up; without a simplex all are compared."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(centroids), np.int64)
        sums = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            vectors = _matrix(batch["vector"])
            if vectors.size and 4.0 * vectors.shape[1] * float(np.abs(vectors).max()) ** 2 >= 2 ** 63:
                raise ValueError("components are too large for squared distances of 64 bits")
            found, _ = nearest(vectors, centroids, _possible(batch, simplex, centroids), measured=False)
            counts += np.bincount(found, minlength=len(centroids))
            for number in np.unique(found):
                sums[number] += vectors[found == number].sum(axis=0)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": held.astype(np.int32), "n": counts[held],
                                          "sums": pa.array(list(sums[held]), pa.list_(pa.int64()))})
    return add_up


def _assigned(simplex: PivotSimplex, centroids: np.ndarray) -> Step:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, best = nearest(_matrix(batch["vector"]), centroids, _possible(batch, simplex, centroids))
            yield pa.RecordBatch.from_pydict(
                {"id": batch["id"], "cluster": found.astype(np.int32), "distance": best})
    return assign


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 0) -> DataFrame:
    """Clusters of ``vectors`` (id long, vector array of whole numbers, all of one length).

    The first centroids are the vectors whose id, after ``seed`` and a colon, has the
    smallest SHA-256; vectors without an id come last.  Each round moves every centroid to
    the mean of its vectors, rounded down; one without vectors stays.  Returns id, cluster,
    squared distance, that distance summed over the cluster and over all, and the SHA-256
    of the final centroid's numbers joined by commas.  Repeated rows count each time; with
    fewer vectors than ``clusters``, each one starts a cluster; none give no rows.

    The pivots are the centroids after the first round: later ones stay near their plane,
    where the bounds are tight.  Only cluster sums leave the tasks, a few numbers for each, so neither one huge cluster
    nor many equal vectors load a single task.  Squared distances must fit 64 bits.
    """
    spark = vectors.sparkSession
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([r["vector"] for r in first], np.int64)
    simplex, placed = None, vectors.select("id", "vector")
    for _ in range(max(1, rounds)):
        sums = placed.mapInArrow(_summed(simplex, centroids), "cluster int, n long, sums array<long>")
        totals = sums.select("cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos").agg(
            F.sum("n").alias("n"), F.sum(F.col("col").cast("decimal(20,0)")).alias("total")).collect()
        means = centroids.copy()
        for r in totals:
            means[r["cluster"], r["pos"]] = int(r["total"]) // r["n"]
        if simplex is None:
            simplex = PivotSimplex(means)
            placed = stored(placed.mapInArrow(
                _placed(simplex), "id long, vector array<long>, place array<double>"), "vectors")
        centroids = means if rounds else centroids
    found = stored(placed.mapInArrow(_assigned(simplex, centroids), "id long, cluster int, distance long"),
                   "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    facts = [(number, total, sum(inertia.values()),
              hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest())
             for number, total in inertia.items()]
    about = spark.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
