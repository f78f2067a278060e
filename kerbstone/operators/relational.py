"""Relational building blocks of a dimensional load.

All operators take DataFrames and column names and return DataFrames. Small
sides are broadcast only after their row count has been checked against a
bound; beyond it the join is left to adaptive query execution, which can still
pick a broadcast at run time or split skewed partitions.
"""

from __future__ import annotations

import weakref
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


_SMALL: "weakref.WeakKeyDictionary[DataFrame, bool]" = weakref.WeakKeyDictionary()


def is_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``limit`` rows; counted once per DataFrame object."""
    known = _SMALL.get(df)
    if known is None:
        known = df.count() <= limit
        _SMALL[df] = known
    return known


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``limit`` rows, else leave it as is.

    The count is one small job over a side that is expected to be small; above
    the bound the planner falls back to a shuffle join.
    """
    return F.broadcast(df) if is_small(df, limit) else df


def lookup(
    df: DataFrame,
    dim: DataFrame,
    left_on: Sequence[Column | str] | Column | str,
    right_on: Sequence[str] | str,
    take: dict[str, Column | str],
    defaults: dict[str, object] | None = None,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left-join ``df`` to ``dim`` on equal values and add the ``take`` columns.

    ``left_on`` may hold expressions; comparison is plain equality, so NULL
    matches nothing. A miss gets the value in ``defaults`` (or NULL). ``dim`` must
    be unique on ``right_on`` for the row count to be kept.
    """
    left_on = [left_on] if isinstance(left_on, (str, Column)) else list(left_on)
    right_on = [right_on] if isinstance(right_on, str) else list(right_on)
    defaults = defaults or {}
    tmp = [f"__lk_{i}" for i in range(len(right_on))]
    right = dim.select(
        *[F.col(r).alias(t) for r, t in zip(right_on, tmp)],
        *[(F.col(v) if isinstance(v, str) else v).alias(f"__take_{k}") for k, v in take.items()],
    )
    cond = None
    for expr, t in zip(left_on, tmp):
        e = F.col(expr) if isinstance(expr, str) else expr
        c = e == right[t]
        cond = c if cond is None else cond & c
    joined = df.join(F.broadcast(right) if is_small(dim, limit) else right, cond, "left")
    out = joined.withColumns({
        k: (F.coalesce(F.col(f"__take_{k}"), F.lit(defaults[k])) if k in defaults
            else F.col(f"__take_{k}"))
        for k in take
    })
    return out.drop(*tmp, *[f"__take_{k}" for k in take])


def join_null_safe(df: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, NULL equal to NULL; ``small`` is broadcast if its size allows."""
    right = small.withColumnsRenamed({k: f"__ns_{k}" for k in keys})
    match = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__ns_{k}")) for k in keys])
    return df.join(sized_broadcast(right), match, how).drop(*[f"__ns_{k}" for k in keys])


def map_distinct(
    df: DataFrame,
    inputs: Sequence[str],
    mapping: DataFrame,
    outputs: dict[str, object],
    domain: DataFrame | None = None,
) -> DataFrame:
    """Attach values that depend only on ``inputs`` by resolving each distinct input once.

    ``mapping`` is any DataFrame keyed by ``inputs``, possibly large (a growing
    dimension). The distinct input tuples of ``domain`` (default: ``df``) are
    matched against it; that small result is checkpointed, its size checked, and
    joined back to ``df`` by broadcast when the size allows, so the rows of
    ``df`` are not shuffled. Misses get the defaults in ``outputs``. Inputs
    compare by plain equality (NULL matches nothing).
    """
    source = df if domain is None else domain
    present = F.lit(True)
    for c in inputs:
        present = present & F.col(c).isNotNull()
    wanted = source.select(*inputs).where(present).distinct()
    matched = wanted.join(mapping.select(*inputs, *outputs), list(inputs), "inner")
    matched = matched.checkpoint(eager=True)
    joined = df.join(sized_broadcast(matched), list(inputs), "left")
    return joined.withColumns({
        k: F.coalesce(F.col(k), F.lit(v)) if v is not None else F.col(k)
        for k, v in outputs.items()
    })


def derive_per_distinct(
    df: DataFrame,
    sources: Sequence[str],
    derive: Callable[[DataFrame], DataFrame],
    outputs: Sequence[str],
) -> DataFrame:
    """Add ``outputs`` computed by ``derive`` once per distinct value of ``sources``.

    Costly parsing (regular expressions over hand-typed text) then runs once per
    distinct text instead of once per row. The distinct values are a partial
    aggregate before the shuffle; the derived mapping is checkpointed, its size
    checked, and joined back (NULL-safe, so NULL inputs map too), by broadcast
    when small enough.
    """
    keys = df.select(*sources).distinct()
    mapping = derive(keys).select(
        *[F.col(c).alias(f"__src_{c}") for c in sources], *outputs
    ).checkpoint(eager=True)
    right = sized_broadcast(mapping)
    cond = None
    for c in sources:
        e = df[c].eqNullSafe(right[f"__src_{c}"])
        cond = e if cond is None else cond & e
    return df.join(right, cond, "left").drop(*[f"__src_{c}" for c in sources])


def new_rows(df: DataFrame, target: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Rows of ``df`` whose key is absent from ``target``: the insert-only merge.

    Rows of ``df`` are not compared with each other, so copies of a new key all
    stay. A NULL key never matches and so always counts as new.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.join(target.select(*keys), keys, "left_anti")


def new_rows_by_range(df: DataFrame, target: DataFrame, key: str,
                      keys: DataFrame | None = None) -> DataFrame:
    """``new_rows`` on one orderable key, reading only the target's overlapping key range.

    ``keys`` may pass a cheaper source of the keys of ``df``, such as the table it derives from.
    Then keys are compared first, and where few are new, only their rows of ``df`` are picked
    out: a history that is mostly loaded is not shuffled.

    The batch's lowest and highest keys bound the target scan; when the target is
    written sorted by its key, Parquet min/max statistics skip every row group
    outside that range, so the anti-join shuffles only the overlapping slice.
    """
    bounds = (df if keys is None else keys).agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return df
    slice_ = target.where(F.col(key).between(bounds["lo"], bounds["hi"])).select(key)
    if keys is not None and slice_.limit(1).count():
        fresh = keys.select(key).join(slice_, key, "left_anti").distinct().checkpoint(eager=True)
        if is_small(fresh):
            return join_null_safe(df, fresh, [key], "left_semi")
    return df.join(slice_, key, "left_anti")


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """``UNION``: concatenate by column name and remove whole-row duplicates."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out.distinct()


def with_member(dim: DataFrame, row: dict[str, object]) -> DataFrame:
    """Add a literal member (such as an unknown row) and remove whole-row duplicates."""
    spark = dim.sparkSession
    member = spark.createDataFrame([tuple(row[f.name] for f in dim.schema.fields)], dim.schema)
    return union_distinct(dim, member)


def seed_if_empty(target: DataFrame, seed: DataFrame) -> DataFrame:
    """Rows of ``seed`` when ``target`` is empty, else nothing (``NOT EXISTS``)."""
    probe = target.select(F.lit(1).alias("__probe")).limit(1)
    return seed.join(probe, F.lit(True), "left_anti")


def rank_key(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add ``rank()`` over the whole input in ``order``; ties share a key.

    The window is unpartitioned, so use it only on inputs of bounded size (one
    row per group of a small lookup).
    """
    return df.withColumn(name, F.rank().over(Window.orderBy(*order)).cast("int"))


def assign_keys(
    new: DataFrame,
    order: Sequence[str],
    start_after: int,
    name: str,
    partitions: int | None = None,
    kind: str = "int",
) -> DataFrame:
    """Number the rows of ``new`` ``start_after + 1, + 2, ...`` in ascending ``order``.

    The numbers are of type ``kind``; more than two thousand million need ``long``.

    ``order`` must be unique per row. The rows are range-partitioned and sorted,
    counted per partition, and each row gets its partition's offset plus its
    position in the partition: no single task sees all rows. The sorted data is
    checkpointed so that positions stay fixed if a task is retried or recomputed.
    """
    n = partitions or max(1, new.sparkSession.sparkContext.defaultParallelism)
    ranged = (
        new.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumns({"__pid": F.spark_partition_id(), "__mid": F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__pid", "__offset")
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    position = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    keyed = ranged.join(F.broadcast(offsets), "__pid").withColumn(
        name, (F.lit(start_after) + F.col("__offset") + position + 1).cast(kind)
    )
    return keyed.drop("__pid", "__mid", "__offset")
