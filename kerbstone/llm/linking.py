"""Connected components of links between rows, inside a task and across the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.common import stored


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For the nodes 0..n-1 and links ``a``-``b``: each node's smallest reachable node."""
    label = np.arange(n)
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        open_ = low < high
        if not open_.any():
            return label
        np.minimum.at(label, high[open_], low[open_])
        while (label[label] != label).any():
            label = label[label]


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup the batches of a partition sorted by ``key`` so that none ends inside a group."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[key].to_numpy()
        # Rows from the last key on wait for the next batch.
        cut = int(np.argmax(keys == keys[-1]))
        if cut or (waiting and waiting[-1][key].iloc[-1] != keys[0]):
            yield pd.concat([*waiting, batch.iloc[:cut]], ignore_index=True)
            waiting = []
        waiting.append(batch.iloc[cut:])
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def spread_groups(rows: DataFrame, keys: list[str], by: str, limit: int) -> DataFrame:
    """Put the rows of each group of two or more into cells that hold at most about ``limit`` rows.

    A larger group is cut into parts by a hash of ``by``, and every pair of parts is a cell,
    so that each pair of rows meets somewhere and no task gets the whole group. Adds
    ``cell``, ``part`` and ``inner``, true in the one cell where rows of the same part are
    to be compared. Groups of one row are left out.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / F.lit(max(1, limit // 2))).cast("int")
    parts = F.when(F.col("n") <= limit, 1).otherwise(parts)
    placed = rows.join(sizes, keys).withColumn("parts", parts).withColumn(
        "part", F.pmod(F.xxhash64(by), F.col("parts")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cell = F.xxhash64(*keys, F.least("part", "other"), F.greatest("part", "other"))
    return placed.withColumns({"cell": cell, "inner": F.col("part") == F.col("other")}).drop(
        "n", "parts", "other")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, from links ``a``, ``b`` (longs).

    Alternates two steps until nothing changes: link each node's larger neighbours
    to its smallest one, then its smaller neighbours. Both keep the components and
    turn them into stars in a few turns. The smallest neighbour comes from a
    partial aggregate and a join, so a node with very many links is not gathered
    in one task. Nodes without links, and links to oneself, are not returned.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        """To each edge ``a``-``b``, the smallest of ``a`` and all its neighbours."""
        least = edges.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a"), F.least("a", "m").alias("m"))
        return edges.join(least, "a")

    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = smallest(large.where("a <> b").distinct())
        small = down.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            down.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        edges = stored(small, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now
