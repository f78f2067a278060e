"""Exact positions in key order, and pages planned from them, without sorting rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, key: str, weight: Column | None = None) -> DataFrame:
    """Per distinct ``key``: its total ``weight`` (default: rows) and that of all keys up to it.

    Returns ``key, total, upto``. Rows are added up per key before they are shuffled. Keys
    are range-partitioned, and one row per partition settles what comes before each, so
    no task sees all keys. A NULL key comes first.
    """
    per_key = rows.groupBy(key).agg(F.sum(F.lit(1) if weight is None else weight).cast("long").alias("total"))
    n = max(1, rows.sparkSession.sparkContext.defaultParallelism)
    ranged = per_key.repartitionByRange(n, key).withColumn(
        "__part", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("__part").agg(F.sum("total").alias("__sum")).select(
        "__part", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy("__part").orderBy(key)
    return ranged.join(F.broadcast(before), "__part").select(
        key, "total", (F.col("__before") + F.sum("total").over(within)).alias("upto"))


def page_plan(rows: DataFrame, key: str, sizes: Sequence[int], after: int = 0) -> DataFrame:
    """Every page of ``rows`` above ``after`` in ``key`` order, for several page sizes at once.

    A page of size n ends with the key on row n, 2n, 3n ... or with the highest key, and takes
    all copies of it, so equal keys never part; a key that ends several pages ends one.
    Returns ``page_size``, ``page`` from 1, ``after_number`` and ``up_to_number`` (exclusive
    and inclusive bound) and ``rows``. No rows give no pages.
    """
    totals = running_totals(rows.where(F.col(key) > after).select(key), key).checkpoint(eager=True)
    last = totals.agg(F.max("upto")).first()[0]
    size = F.col("page_size")
    ends = (F.floor(F.col("upto") / size) > F.floor((F.col("upto") - F.col("total")) / size)) | (
        F.col("upto") == last)
    bounds = totals.withColumn("page_size", F.explode(F.array(*[F.lit(s).cast("int") for s in sizes]))).where(ends)
    # One row per page is left here.
    in_order = Window.partitionBy("page_size").orderBy(key)
    return bounds.select(
        "page_size", F.row_number().over(in_order).alias("page"),
        F.lag(key, 1, after).over(in_order).cast("long").alias("after_number"),
        F.col(key).alias("up_to_number"),
        (F.col("upto") - F.lag("upto", 1, 0).over(in_order)).alias("rows"))


def first_rows(rows: DataFrame, key: str, n: int, after: int) -> DataFrame:
    """The ``n`` rows with the smallest keys above ``after``, in key order.

    Of the copies of the last key as many are taken as there is room for.
    """
    above = rows.where(F.col(key) > after)
    end = running_totals(above.select(key), key).where(F.col("upto") >= n).orderBy(key).first()
    if end is None:
        return above.orderBy(key)
    room = n - (end["upto"] - end["total"])
    last = above.where(F.col(key) == end[key]).limit(room)
    return above.where(F.col(key) < end[key]).unionByName(last).orderBy(key)
