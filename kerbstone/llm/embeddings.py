"""Near-duplicate embeddings by counting collisions of projections.

Vectors that point almost the same way lie close together on every line they are
projected on. Each of many tables sorts the vectors along one random line and counts
a collision for every two whose places differ by no more than a window, centred on
either. Further lines cut each table into cells first, so that windows hold few
vectors even under a very frequent label. Pairs with enough collisions are compared
exactly. How many are enough follows from the recall wanted at the similarity limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, exp, pi, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm.common import read_table, stored
from kerbstone.llm.linking import components, spread_groups, whole_groups

MIN_COSINE = 0.98
TABLES = 40
CELL_LINES = 8
CELL_WIDTH = 1.0
RECALL = 0.995
CELL_ROWS = 4000
PAIRS_PER_BATCH = 100_000


def window_of(min_cosine: float) -> float:
    """A window that two vectors at the limit miss once in a hundred times."""
    return 2.6 * sqrt(2 - 2 * min_cosine)


def needed_collisions(min_cosine: float = MIN_COSINE, tables: int = TABLES,
                      recall: float = RECALL) -> int:
    """The largest count that pairs at the similarity limit reach with probability ``recall``.

    On a random line such a pair lies apart by a normal deviate scaled by its distance.
    """
    distance = sqrt(2 - 2 * min_cosine)
    z = CELL_WIDTH / distance
    same_cell = erf(z / sqrt(2)) - sqrt(2 / pi) * (1 - exp(-z * z / 2)) / z
    p = same_cell ** CELL_LINES * erf(window_of(min_cosine) / distance / sqrt(2))
    reached, count = 1.0, 0
    while reached >= recall:
        reached -= comb(tables, count) * p ** count * (1 - p) ** (tables - count)
        count += 1
    return max(1, count - 1)


def usable(vector: str = "embedding") -> Column:
    """Whether a vector has a direction: all components finite, and not all zero."""
    numbers = F.col(vector).cast("array<double>")
    return F.coalesce(F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) < float("inf")))
                      & F.exists(numbers, lambda x: x != 0), F.lit(False))


def project(classes: DataFrame) -> DataFrame:
    """Place each ``id, label, vector`` in every table: ``id, label, table, group, place``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            vectors = batch.column(2).to_pylist()
            sizes = np.array([len(v) for v in vectors], np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                unit = np.array([vectors[i] for i in rows], np.float64)
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                random = np.random.default_rng(int(size))
                for table in range(TABLES):
                    at = unit @ random.normal(size=(int(size), CELL_LINES + 1))
                    shift = random.uniform(0, CELL_WIDTH, CELL_LINES)
                    cells = np.floor((at[:, 1:] + shift) / CELL_WIDTH).astype(np.int64)
                    group = np.full(len(rows), size, np.int64)
                    for column in cells.T:
                        group = group * 1_000_003 + column
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[rows]), pa.array(labels[rows]),
                         pa.array(np.full(len(rows), table, np.int32)), pa.array(group),
                         pa.array(at[:, 0])], ["id", "label", "table", "group", "place"])

    return classes.select("id", F.col("label").cast("long"), "vector").mapInArrow(
        run, "id long, label long, table int, group long, place double")


def collisions(placed: DataFrame, window: float) -> DataFrame:
    """Pairs ``a < b`` and the number of tables in which they collide."""
    cells = spread_groups(placed, ["label", "table", "group"], "id", CELL_ROWS).select(
        "id", "place", "cell", "part", "inner")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "cell"):
            ids, place, cell, part, inner = (rows[c].to_numpy() for c in rows)
            found, waiting = [], 0
            for k in range(1, len(rows)):
                i = np.flatnonzero((cell[k:] == cell[:-k]) & (place[k:] - place[:-k] <= window))
                if not len(i):
                    break
                # Rows of one part meet in several cells, but are compared in one.
                i = i[np.where(part[i] == part[i + k], inner[i] & inner[i + k], True)]
                found.append((np.minimum(ids[i], ids[i + k]), np.maximum(ids[i], ids[i + k])))
                waiting += len(i)
                if waiting >= PAIRS_PER_BATCH:
                    yield pd.DataFrame(dict(zip("ab", map(np.concatenate, zip(*found)))))
                    found, waiting = [], 0
            if found:
                yield pd.DataFrame(dict(zip("ab", map(np.concatenate, zip(*found)))))

    return cells.repartition("cell").sortWithinPartitions("cell", "place").mapInPandas(
        run, "a long, b long").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two arrays of doubles; null if their lengths differ."""
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)

    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link ``vec_id, embedding, label`` of equal labels whose cosine is at least ``min_cosine``.

    Returns one row per vector: ``vec_id``; ``n_links``, the other vectors linked
    directly; ``component_id``, the smallest vec_id reachable over links; and ``kept``, true for
    that one. Vectors without a direction or label have no links. Equal vectors are one class
    and are not compared with each other. Rows that repeat a vec_id are vectors of their own,
    and so are rows without one; a component of only such rows has no id and keeps none.
    """
    rows = vectors.select("vec_id", "label", F.when(
        F.col("label").isNotNull() & usable(), F.col("embedding").cast("array<double>")).alias("vector"))
    # Storing the classes fixes their numbers.
    classes = stored(rows.where("vector IS NOT NULL").groupBy("label", "vector").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).withColumn(
        "id", F.monotonically_increasing_id()), "vectors")
    likely = collisions(project(classes), window_of(min_cosine)).where(
        F.col("n") >= needed_collisions(min_cosine))
    a, b = (classes.select(F.col("id").alias(k), F.col("vector").alias(f"vector_{k}"),
                           F.col("copies").alias(f"copies_{k}")) for k in "ab")
    links = stored(likely.join(a, "a").join(b, "b").where(
        cosine(F.col("vector_a"), F.col("vector_b")) >= min_cosine).select(
        "a", "b", "copies_a", "copies_b"), "vector-links")
    linked = links.select(F.col("a").alias("id"), F.col("copies_b").alias("n")).union(
        links.select("b", "copies_a")).groupBy("id").agg(F.sum("n").alias("linked"))
    members = stored(components(links.select("a", "b")).withColumnRenamed("node", "id").join(
        classes.select("id", "first"), "id"), "vector-members")
    named = members.select("id", "component").join(
        members.groupBy("component").agg(F.min("first").alias("name")), "component")
    found = classes.join(linked, "id", "left").join(named, "id", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("name", "first").alias("component_id"))
    return rows.join(found, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings of a folder of tables."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
