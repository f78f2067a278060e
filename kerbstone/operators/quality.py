"""Data-quality checks: referential integrity, row-count matches, key uniqueness.

Every check returns a DataFrame; nothing stops a job unless the caller decides so.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators import relational as rel


@dataclass(frozen=True)
class Reference:
    """A foreign key of the fact and the dimension key it must appear in."""

    check: str
    fk_column: str
    dimension: str
    pk_column: str
    description: str


@dataclass(frozen=True)
class Check:
    """Any query, and how many rows it should return."""

    name: str
    query: DataFrame
    expected: int


def run_checks(checks: Sequence[Check]) -> DataFrame:
    """Count the rows of every check's query: check, expected, actual, passed.

    A failed check is a row like any other and stops nothing.
    """
    out = None
    for c in checks:
        row = c.query.agg(F.count(F.lit(1)).alias("actual")).select(
            F.lit(c.name).alias("check"), F.lit(c.expected).cast("long").alias("expected"),
            "actual", (F.col("actual") == c.expected).alias("passed"))
        out = row if out is None else out.unionByName(row)
    return out


def orphans(fact: DataFrame, dims: dict[str, DataFrame],
            references: Sequence[Reference]) -> DataFrame:
    """Every foreign-key value missing from its dimension, with its fact row count.

    One pass over the fact: all foreign keys are unpivoted to text and counted per
    value (a partial aggregate before the shuffle), then anti-joined against the
    dimension keys. A NULL key never matches, so it is reported as an orphan.
    Columns: check, fk_column, fk_value, rows.
    """
    stacked = fact.select(F.explode(F.array(*[
        F.struct(F.lit(r.check).alias("check"), F.lit(r.fk_column).alias("fk_column"),
                 F.col(r.fk_column).cast("string").alias("fk_value"))
        for r in references
    ])).alias("ref")).select("ref.*")
    counted = stacked.groupBy("check", "fk_column", "fk_value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    keys = None
    for r in references:
        k = dims[r.dimension].select(
            F.lit(r.check).alias("check"), F.col(r.pk_column).cast("string").alias("fk_value")
        )
        keys = k if keys is None else keys.unionByName(k)
    return counted.join(keys.distinct(), ["check", "fk_value"], "left_anti").select(
        "check", "fk_column", "fk_value", "rows"
    )


def count_match(check: str, description: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """Passes when both inputs have the same row count: the distinct counts number one."""
    counts = left.agg(F.count(F.lit(1)).alias("n")).unionByName(
        right.agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.agg(F.count_distinct("n").alias("actual")).select(
        F.lit(check).alias("check"), F.lit(description).alias("description"),
        F.lit(1).cast("long").alias("expected"), F.col("actual").cast("long").alias("actual"),
    )


def count_differences(left: DataFrame, right: DataFrame, key: str,
                      names: tuple[str, str], block: int = 1 << 12) -> DataFrame:
    """Keys that ``left`` and ``right`` hold on different numbers of rows, with both numbers.

    Both tables are first summed up over blocks of neighbouring keys, by row count and by a sum
    of key hashes, which do not depend on order. Only blocks that differ are then
    counted key by key, so two tables that agree nearly everywhere shuffle next to nothing.
    """
    sides = left.select(key, F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        right.select(key, F.lit(0).alias("a"), F.lit(1).alias("b"))).withColumn("block", F.floor(F.col(key) / block))
    mark = F.xxhash64(key).cast("decimal(38,0)")
    blocks = sides.groupBy("block").agg(
        F.sum(F.col("a") - F.col("b")).alias("rows"), F.sum(mark * (F.col("a") - F.col("b"))).alias("marks")).where(
        "rows <> 0 OR marks <> 0").select("block").checkpoint(eager=True)
    counted = sides.join(rel.sized_broadcast(blocks), "block", "left_semi").groupBy(key).agg(
        F.sum("a").alias(names[0]), F.sum("b").alias(names[1]))
    return counted.where(F.col(names[0]) != F.col(names[1]))


def audit(count_checks: DataFrame, orphan_rows: DataFrame,
          references: Sequence[Reference]) -> DataFrame:
    """One row per check: expected and actual counts, and whether they agree.

    A reference check's actual count is 1 when it has any orphan, else 0.
    """
    spark = orphan_rows.sparkSession
    refs = spark.createDataFrame(
        [(r.check, r.description) for r in references], "check string, description string"
    )
    found = orphan_rows.select("check").distinct().withColumn("__found", F.lit(1))
    ref_rows = refs.join(F.broadcast(found), "check", "left").select(
        "check", "description", F.lit(0).cast("long").alias("expected"),
        F.coalesce(F.col("__found"), F.lit(0)).cast("long").alias("actual"),
    )
    out = count_checks.unionByName(ref_rows)
    return out.withColumn("passed", F.col("expected") == F.col("actual"))


def duplicate_codes(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Codes occurring more than once per lookup: (lookup, code, copies)."""
    out = None
    for name, (df, column) in tables.items():
        d = (
            df.groupBy(F.col(column).alias("code")).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(name).alias("lookup"), "code", "copies")
        )
        out = d if out is None else out.unionByName(d)
    return out


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys on more than one row, with copies and distinct row contents (NULLs equal).

    Keys on one row are dropped first by counting keys alone (a narrow shuffle
    of one column). Only rows of repeated keys are then grouped by their whole
    content, and those groups by key, so no group of copies is ever gathered
    into one place.
    """
    repeated = (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("__c")).where(F.col("__c") > 1).select(key)
    )
    candidates = df.join(repeated, key, "left_semi")
    versions = candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        versions.groupBy(key)
        .agg(F.sum("__n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
        .select(key, F.col("copies").cast("long"), F.col("versions").cast("long"),
                (F.col("versions") > 1).alias("conflicting"))
    )
