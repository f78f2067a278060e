"""Centroid clustering of vectors in whole numbers, with zone maps that rule out far centroids.

Vectors are ordered along a Hilbert curve through the directions in which a sample
varies most, and packed into blocks with the lowest and highest value of every component.
From such a box follow the least and the greatest distance that any of its vectors can have
to a centroid; only centroids that may be nearest to some vector are compared with the
block. All arithmetic is exact, so the result depends on neither blocks nor order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm.common import read_table, stored

BLOCK_VECTORS = 250
# Vectors the curve's directions are fitted to; the first centroids are the first of them.
SAMPLE_VECTORS = 4096
CURVE_AXES, CURVE_BITS = 8, 8
# Distances between vectors of smaller whole numbers fit into 64 bits.
LARGEST = 1 << 27


def whole_numbers(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``whole``, each component times ``scale`` rounded down."""
    x = F.col("embedding").cast("array<double>")
    fits = F.forall(x, lambda v: F.abs(v * scale) < LARGEST)
    return vectors.where((F.size(x) == dimensions) & fits).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("int")).alias("whole"))


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells``, coordinates below ``2 ** bits``."""
    x = cells.astype(np.uint64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for row in x:
            flip = (row >> np.uint64(bit) & np.uint64(1)).astype(bool)
            swap = np.where(flip, np.uint64(0), (x[0] ^ row) & low)
            row ^= swap
            x[0] ^= np.where(flip, low, swap)
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> np.uint64(bit) & np.uint64(1), np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turn
    index = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            index = index << np.uint64(1) | row >> np.uint64(bit) & np.uint64(1)
    return index


def curve_through(sample: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that places vectors on a curve through the main directions of ``sample``."""
    centre = sample.mean(axis=0)
    axes = np.linalg.svd(sample - centre, full_matrices=False)[2][:CURVE_AXES].T
    seen = (sample - centre) @ axes
    low, width = seen.min(axis=0), np.maximum(np.ptp(seen, axis=0), 1)

    def place(vectors: np.ndarray) -> np.ndarray:
        cells = ((vectors - centre) @ axes - low) / width * (1 << CURVE_BITS)
        index = hilbert_index(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
        return (index ^ np.uint64(1 << 63)).view(np.int64)

    return place


def in_blocks(whole: DataFrame, dimensions: int, sample: np.ndarray) -> DataFrame:
    """Blocks of neighbouring vectors: their ids, components and box, as packed 32-bit numbers."""
    place = curve_through(sample)

    def unpack(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column(1).flatten().to_numpy().reshape(-1, dimensions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = unpack(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v.tobytes() for v in x], pa.binary()),
                 pa.array(place(x), pa.int64())], ["vec_id", "whole", "at"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, blocks, boxes = [], [], []
            for first in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(first, BLOCK_VECTORS)
                packed = b"".join(part.column(1).to_pylist())
                x = np.frombuffer(packed, np.int32).reshape(-1, dimensions)
                ids.append(part.column(0).to_pylist())
                blocks.append(packed)
                boxes.append(np.stack([x.min(axis=0), x.max(axis=0)]).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.list_(pa.int64())), pa.array(blocks, pa.binary()),
                 pa.array(boxes, pa.binary())], ["ids", "vectors", "box"])

    # Equal vectors share a place, so a hash of the id keeps them from meeting in one task.
    placed = whole.mapInArrow(run, "vec_id long, whole binary, at long").withColumn(
        "spread", F.xxhash64("vec_id"))
    return placed.repartitionByRange("at", "spread").sortWithinPartitions("at").select(
        "vec_id", "whole").mapInArrow(pack, "ids array<long>, vectors binary, box binary")


def candidates(box: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to some vector inside ``box``."""
    below, above = box[0] - centroids, centroids - box[1]
    least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=1)
    greatest = (np.minimum(below, above) ** 2).sum(axis=1)
    return np.flatnonzero(least <= greatest.min())


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first one of several, and its squared distance."""
    top = int(max(np.abs(vectors).max(), np.abs(centroids).max()))
    if 4 * top * top * vectors.shape[1] < 1 << 53:
        # Sums of whole numbers of this size are exact in double precision.
        x, c = vectors.astype(np.float64), centroids.astype(np.float64)
        d = (x * x).sum(axis=1)[:, None] - 2 * x @ c.T + (c * c).sum(axis=1)
    else:
        d = np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    best = d.argmin(axis=1)
    return best, d[np.arange(len(d)), best].astype(np.int64)


def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple]:
    """Ids, vectors, cluster and squared distance of each block of ``batch``."""
    for ids, packed, box in zip(*(c.to_pylist() for c in batch.columns)):
        x = np.frombuffer(packed, np.int32).reshape(-1, centroids.shape[1]).astype(np.int64)
        near = candidates(np.frombuffer(box, np.int32).reshape(2, -1).astype(np.int64), centroids)
        best, distance = nearest(x, centroids[near])
        yield ids, x, near[best], distance


def totals(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Size, sum of distances and sums of components of each non-empty cluster."""
    k, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, inertia = np.zeros((2, k), np.int64)
        sums = np.zeros((k, dimensions), np.int64)
        for batch in batches:
            for _, x, cluster, distance in assigned(batch, centroids):
                size += np.bincount(cluster, minlength=k)
                np.add.at(inertia, cluster, distance)
                for c in np.unique(cluster):
                    sums[c] += x[cluster == c].sum(axis=0)
        used = np.flatnonzero(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(size[used]), pa.array(inertia[used]),
             pa.array(sums[used].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "inertia", "sums"])

    def summed(column: Column) -> Column:
        return F.sum(column.cast("decimal(38,0)"))

    rows = blocks.mapInArrow(run, "cluster int, n long, inertia long, sums array<long>").groupBy(
        "cluster").agg(summed(F.col("n")), summed(F.col("inertia")),
                       F.array(*[summed(F.col("sums")[i]) for i in range(dimensions)])).collect()
    return {r[0]: (int(r[1]), int(r[2]), [int(s) for s in r[3]]) for r in rows}


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64,
            scale: int = 256, seed: str = "2") -> DataFrame:
    """Assign each vector of ``vec_id, embedding`` to one of ``k`` centroids after ``rounds`` updates.

    Components become whole numbers: times ``scale``, rounded down. The first centroids are the
    vectors whose SHA-256 of ``<seed>:<vec_id>`` is smallest, vectors without an id last. Each
    round assigns all vectors to the nearest centroid by squared Euclidean distance, the first
    of equally near ones, and moves each centroid to the mean of its vectors, rounded down; one
    without vectors stays. Returns ``vec_id``, ``cluster``, ``distance``, the distances summed
    over the cluster (``cluster_inertia``) and over all (``inertia``), and the final
    ``centroid``, its components joined by commas.

    Vectors that are null, have another number of components, or hold a null or non-finite
    component or one of 2**27 or more after scaling are left out. Repeated rows count and are
    returned each. With fewer vectors than ``k`` there are as many centroids as vectors, and an
    empty table gives an empty result. Other columns are ignored.
    """
    whole = whole_numbers(vectors, dimensions, scale)
    sample = whole.orderBy(
        F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(),
        "whole").limit(max(k, SAMPLE_VECTORS)).collect()
    known = np.array([r["whole"] for r in sample], np.int64).reshape(-1, dimensions)
    centroids = known[:k]
    schema = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
              "centroid string")
    if not len(known):
        return vectors.sparkSession.createDataFrame([], schema)
    blocks = stored(in_blocks(whole, dimensions, known), "vector-blocks")
    for _ in range(rounds):
        centroids = centroids.copy()
        for c, (n, _, sums) in totals(blocks, centroids).items():
            centroids[c] = [s // n for s in sums]
    inertia = {c: total for c, (_, total, _) in totals(blocks, centroids).items()}
    overall = sum(inertia.values())
    spelled = [",".join(map(str, c)) for c in centroids.tolist()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, own, distance in assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(own, pa.int32()), pa.array(distance),
                     pa.array([inertia[c] for c in own.tolist()], pa.int64()),
                     pa.array([overall] * len(own), pa.int64()),
                     pa.array([spelled[c] for c in own.tolist()])],
                    ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"])

    return blocks.mapInArrow(run, schema)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings of a folder of tables, with a digest of each centroid."""
    return cluster(read_table(spark, folder, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2("centroid", 256).alias("centroid_sha256"))
