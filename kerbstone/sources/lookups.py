"""Staging the five lookups from CSV files with one header line, by column position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbstone import schemas
from kerbstone.plans.star import Lookups


def write_csv(df: DataFrame, path: str) -> None:
    """Write a lookup as one CSV file with a header line and standard quoting.

    A lookup is a fixed-size table, so one file is written. Blanks are kept as typed.
    """
    (
        df.coalesce(1).write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_stage(spark: SparkSession, path: str, name: str, header: bool = True) -> DataFrame:
    """Read a lookup CSV by position, every column as text; a malformed line fails the job."""
    return (
        spark.read.schema(schemas.LOOKUP_SCHEMAS[name])
        .option("header", header)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def stage_lookups(spark: SparkSession, csv_folder: str, staging_folder: str) -> Lookups:
    """Replace each lookup's staging table with the contents of its CSV file."""
    staged = {}
    for name, table in schemas.LOOKUP_STAGING_TABLES.items():
        target = f"{staging_folder}/{table}"
        read_csv_stage(spark, f"{csv_folder}/{name}", name).write.mode("overwrite").parquet(target)
        staged[name] = spark.read.parquet(target)
    return Lookups.from_dict(staged)


def export_lookups(lookups: Lookups, csv_folder: str) -> None:
    """Write every lookup as a CSV file, as delivered to the load."""
    for name, df in lookups.as_dict().items():
        write_csv(df, f"{csv_folder}/{name}")
