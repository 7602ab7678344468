"""Exact k-means over whole-number vectors, with a zone map that rules most centroids out for whole blocks.

Vectors are stored once in the order of a Hilbert curve, so neighbours in the file are neighbours in space. Every
``BLOCK`` consecutive vectors have a box, their least and greatest value per component. Distances from a box to the
centroids bound the distances of all its vectors: a centroid whose least possible distance exceeds another's
greatest cannot be the nearest one of any vector in the block. Only the others are compared, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.session import new_work_dir

BLOCK = 512
# Beyond this size of a component, squared distances of 64 components might not fit a long.
LARGEST = 2 ** 27
# Up to this size, products and their sums are exact in double precision.
_EXACT = 2 ** 20
# The curve runs through the directions in which the first centroids differ most, with so many bits for each.
_AXES, _BITS = 8, 7


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells along a Hilbert curve. ``cells`` has one row per cell and one column per axis, with whole
    numbers below ``2 ** bits``; neighbouring places are neighbouring cells."""
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):  # undo the turns and mirrorings of ever smaller sub-cubes
        low = (1 << bit) - 1
        for axis in range(len(axes)):
            mirrored = (axes[axis] >> bit & 1).astype(bool)
            swap = np.where(mirrored, 0, (axes[0] ^ axes[axis]) & low)
            axes[0] = np.where(mirrored, axes[0] ^ low, axes[0] ^ swap)
            axes[axis] = axes[axis] ^ swap if axis else axes[0]
    for axis in range(1, len(axes)):  # Gray code
        axes[axis] = axes[axis] ^ axes[axis - 1]
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis ^ turned) >> bit & 1
    return place


def _whole_numbers(batch: pa.RecordBatch, length: int, scale: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and scaled vectors of the rows that can be clustered."""
    ids, lists = batch.column(0), batch.column(1)
    right = pc.equal(pc.fill_null(pc.list_value_length(lists), -1), length)
    ids, lists = ids.filter(right), lists.filter(right)
    values = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = np.floor(values * scale)
        good = (np.abs(scaled) < LARGEST).all(axis=1)  # false for null (NaN) and infinite components
    return ids.filter(pa.array(good)), scaled[good].astype(np.int32)


def _rows(ids: pa.Array, vectors: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.record_batch({"vec_id": ids, "vector": pa.ListArray.from_arrays(offsets, vectors.ravel()), **more})


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, length)


class Zones:
    """Nearest centroids of Hilbert-ordered vectors, block by block."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.int64)

    def candidates(self, vectors: np.ndarray) -> np.ndarray:
        """Numbers of the centroids that can be nearest to a vector inside the box around ``vectors``."""
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        below, above = low - self.centroids, self.centroids - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=1)
        greatest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=1)
        return np.flatnonzero(least <= greatest.min())

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector its centroid (of equally near ones the smallest number) and the squared distance."""
        cluster, distance = np.empty(len(vectors), dtype=np.int32), np.empty(len(vectors), dtype=np.int64)
        for at in range(0, len(vectors), BLOCK):
            block = vectors[at:at + BLOCK].astype(np.int64)
            near = self.candidates(block)
            centroids = self.centroids[near]
            if max(np.abs(block).max(), np.abs(centroids).max()) <= _EXACT:
                block, centroids = block.astype(np.float64), centroids.astype(np.float64)
                far = (block ** 2).sum(axis=1)[:, None] - 2 * block @ centroids.T + (centroids ** 2).sum(axis=1)
            else:
                far = np.stack([((block - c) ** 2).sum(axis=1) for c in centroids], axis=1)
            best = far.argmin(axis=1)
            cluster[at:at + BLOCK] = near[best]
            distance[at:at + BLOCK] = far[np.arange(len(block)), best]
        return cluster, distance


def _sums(zones: Zones, length: int):
    """Per task and centroid, how many vectors are nearest to it (place -1) and their sum per component."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(zones.centroids), length + 1), dtype=np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), length)
            cluster, _ = zones.nearest(vectors)
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            if len(found):
                total[found, :length] += np.add.reduceat(vectors[order].astype(np.int64), first, axis=0)
                total[found, length] += np.diff(np.append(first, len(order)))
        cluster, place = np.indices(total.shape)
        yield pa.record_batch({"cluster": cluster.ravel().astype(np.int32), "place": place.ravel().astype(np.int32),
                               "total": total.ravel()})
    return add


def _next_centroids(stored: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of every cluster's mean; a centroid without vectors stays. The driver gets one number per centroid
    and component."""
    length = centroids.shape[1]
    totals = (stored.select("vector").mapInArrow(_sums(Zones(centroids), length), "cluster int, place int, total long")
              .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    found = {(r["cluster"], r["place"]): int(r["total"]) for r in totals}
    return np.array([[found[c, i] // found[c, length] for i in range(length)] if found.get((c, length)) else old
                     for c, old in enumerate(centroids.tolist())], dtype=np.int64)


def _hilbert_order(seeds: np.ndarray, length: int, scale: int):
    """A function that adds every vector's place on the curve. The directions and their range come from ``seeds``;
    they decide only how tight the boxes are, never a result."""
    middle = seeds.mean(axis=0)
    directions = np.linalg.svd(seeds - middle, full_matrices=False)[2][:_AXES].T
    spread = 2 * np.abs((seeds - middle) @ directions).max() + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = _whole_numbers(batch, length, scale)
            cells = ((vectors - middle) @ directions / spread + 0.5) * (1 << _BITS)
            cells = np.clip(cells, 0, (1 << _BITS) - 1).astype(np.int64)
            yield _rows(ids, vectors, place=hilbert_places(cells, _BITS))
    return place


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, length: int = 64, scale: int = 256,
                    seed: int = 2) -> DataFrame:
    """K-means over ``vectors`` (``vec_id``, ``embedding``; other columns are not read), in whole numbers throughout,
    so that every run gives the same clusters.

    A component ``x`` counts as ``floor(scale * x)``. The first centroids are the vectors whose SHA-256 of
    ``<seed>:<vec_id>`` is smallest. In every round each vector goes to its nearest centroid (squared Euclidean
    distance, of equally near ones the smaller number), and every centroid moves to the floor of its vectors' mean.
    Returns one row per vector: ``vec_id``, ``cluster``, ``distance`` (squared), ``centroid``, and the sums of the
    distances within the cluster (``cluster_inertia``) and of all vectors (``inertia``).

    Left out are vectors that are null, of another length, or hold a component that is null, not finite or 2**27 or
    more after scaling (squared distances would not fit a long). Repeated rows count each time. Fewer vectors than
    ``clusters`` give as many clusters; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding")
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rows(*_whole_numbers(batch, length, scale))

    draw = F.sha2(F.concat(F.lit("%d:" % seed), F.col("vec_id").cast("string")), 256)
    first = (vectors.mapInArrow(convert, "vec_id %s, vector array<int>" % id_type)
             .orderBy(draw.asc_nulls_last()).limit(clusters).collect())
    centroids = np.array([r["vector"] for r in first], dtype=np.int64).reshape(-1, length)
    folder = new_work_dir(spark, "centroids")
    schema = "vec_id %s, vector array<int>, place long" % id_type
    if not len(centroids):
        vectors = vectors.limit(0)
        centroids = np.zeros((1, length), dtype=np.int64)
    # equal vectors share a place on the curve: their ids let a range of them be split
    (vectors.mapInArrow(_hilbert_order(centroids, length, scale), schema)
     .repartitionByRange("place", F.xxhash64("vec_id")).sortWithinPartitions("place")
     .drop("place").write.parquet(folder + "/ordered"))
    stored = spark.read.schema("vec_id %s, vector array<int>" % id_type).parquet(folder + "/ordered")
    for _ in range(rounds):
        centroids = _next_centroids(stored, centroids)
    zones = Zones(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = zones.nearest(_matrix(batch.column(1), length))
            yield pa.record_batch({"vec_id": batch.column(0), "cluster": cluster, "distance": distance})

    schema = "vec_id %s, cluster int, distance long" % id_type
    stored.mapInArrow(assign, schema).write.parquet(folder + "/assigned")
    assigned = spark.read.schema(schema).parquet(folder + "/assigned")
    inertia = {r["cluster"]: int(r["total"]) for r in
               assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    known = spark.createDataFrame([(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in inertia],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (assigned.join(F.broadcast(known), "cluster")  # one row per cluster
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
