"""Column profiles and approximate aggregates over whole tables.

Exact profiles unpivot every column to (column, value) pairs and count them with
a partial aggregate before the shuffle; approximate ones use HyperLogLog++
(``approx_count_distinct``), which shuffles no values. A profile that is kept up to date
stores its sketches, so that a new batch is merged without reading earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Two to this power is the number of registers of a stored sketch: an error of about 0.4%.
SKETCH_SIZE = 16


def _value_counts(df: DataFrame) -> DataFrame:
    """(column_name, value, n) for every column and distinct value, NULL included."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in df.columns
    ])).alias("kv")).select("kv.*")
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _ordered(df: DataFrame, columns: list[str]) -> DataFrame:
    order = df.sparkSession.createDataFrame(
        list(enumerate(columns)), "__pos int, column_name string"
    )
    return df.join(F.broadcast(order), "column_name", "right").orderBy("__pos").drop("__pos")


def profile(df: DataFrame) -> DataFrame:
    """Per column: non-NULL and NULL rows, 'NaN' and empty texts, distinct non-NULL values."""
    counts = _value_counts(df)
    v = F.col("value")
    out = counts.groupBy("column_name").agg(
        F.sum(F.when(v.isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("non_null"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(v == "NaN", F.col("n")).otherwise(0)).cast("long").alias("nan_text"),
        F.sum(F.when(v == "", F.col("n")).otherwise(0)).cast("long").alias("empty_text"),
        F.count(v).cast("long").alias("distinct_values"),
    )
    return _ordered(out, df.columns)


def candidate_keys(df: DataFrame) -> DataFrame:
    """Per column: distinct values, their ratio to all rows, and whether it is a key."""
    counts = _value_counts(df)
    v = F.col("value")
    per = counts.groupBy("column_name").agg(
        F.count(v).cast("long").alias("distinct_values"),
        F.sum("n").cast("long").alias("__rows"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).alias("__nulls"),
        F.max(F.when(v.isNotNull(), F.col("n"))).alias("__max"),
    )
    out = per.select(
        "column_name", "distinct_values",
        (F.col("distinct_values") / F.col("__rows")).cast("double").alias("distinct_ratio"),
        ((F.col("__nulls") == 0) & (F.coalesce(F.col("__max"), F.lit(0)) <= 1))
        .alias("is_candidate_key"),
    )
    return _ordered(out, df.columns)


def approx_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact NULL counts and an approximate distinct count.

    Rows are unpivoted to (column, value) pairs and aggregated per column, so
    each task keeps one HyperLogLog++ sketch per column and merges them after a
    shuffle of sketches only, never of values.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in df.columns
    ])).alias("kv")).select("kv.*")
    out = stacked.groupBy("column_name").agg(
        F.count("value").cast("long").alias("non_null"),
        (F.count(F.lit(1)) - F.count("value")).cast("long").alias("nulls"),
        F.approx_count_distinct("value", rsd).cast("long").alias("approx_distinct"),
    )
    return _ordered(out, df.columns)


def store_profile(batch: DataFrame, path: str, earlier: str | None = None) -> None:
    """Write to ``path`` a profile of ``batch`` and of all batches in the profile at ``earlier``.

    A profile has a row per column, with counts and a sketch of its distinct values. The
    earlier profile stays as it is, so a failed update can simply be repeated.
    """
    value = F.col("value")
    # Sketches pass over empty text, so they are given hashes.
    profile = batch.select(F.posexplode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in batch.columns
    ])).alias("position", "cell")).select("position", "cell.*").groupBy("position", "column_name").agg(
        F.count(value).alias("non_null"),
        F.count_if(value.isNull()).alias("nulls"),
        F.count_if(value == "NaN").alias("nan_text"),
        F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_SIZE).alias("sketch"),
    )
    if earlier:
        profile = profile.unionByName(batch.sparkSession.read.parquet(earlier)).groupBy("column_name").agg(
            F.min("position").alias("position"), *[F.sum(c).alias(c) for c in ("non_null", "nulls", "nan_text")],
            F.hll_union_agg("sketch").alias("sketch"))
    profile.coalesce(1).write.parquet(path)


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """Per column of a stored profile: filled, NULL and 'NaN' rows, and about how many distinct values."""
    return spark.read.parquet(path).orderBy("position").select(
        "column_name", "non_null", "nulls", "nan_text", F.hll_sketch_estimate("sketch").alias("approx_distinct"))


def heavy_hitters(df: DataFrame, column: str, fraction: float) -> DataFrame:
    """Values of ``column`` on at least ``fraction`` of all rows, with their row counts.

    Rows are counted per value within each task before they are shuffled, so a very
    frequent value travels as one row per task.
    """
    total = df.count()
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= F.lit(fraction * total))
