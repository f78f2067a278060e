"""Whole runs of the load: land, stage, load, and the checks that compare runs.

Every run works in its own folder (landing, staging, lookups as CSV, star) and
takes raw ticket DataFrames and lookups as inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone import schemas
from kerbstone.plans import load, star
from kerbstone.plans.star import Lookups
from kerbstone.sources import landing
from kerbstone.sources import lookups as lookup_source


@dataclass
class Run:
    """The folders of one load run."""

    spark: SparkSession
    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def lookup_csv(self) -> str:
        return f"{self.root}/lookups_csv"

    @property
    def warehouse(self) -> load.Warehouse:
        return load.Warehouse(self.spark, f"{self.root}/star")

    def land(self, tickets: DataFrame, **kwargs) -> list[int]:
        return landing.extract_land(tickets, self.landing, **kwargs)

    def stage_tickets(self) -> DataFrame:
        return landing.stage_tickets(self.spark, self.landing,
                                     f"{self.staging}/stage_parking_violations")

    def stage_lookups(self, lookups: Lookups) -> Lookups:
        lookup_source.export_lookups(lookups, self.lookup_csv)
        return lookup_source.stage_lookups(self.spark, self.lookup_csv, self.staging)

    def load(self, staged: DataFrame, lookups: Lookups, strict: bool = False) -> load.LoadResult:
        return load.load_star(staged, lookups, self.warehouse, strict)

    def create_tables(self) -> DataFrame:
        """Replace the staging tables, dimensions and fact by empty ones; list their columns."""
        columns = []
        for table, schema in schemas.RUN_TABLES.items():
            path = (self.warehouse.path(table) if table in schemas.STAR_KEYS
                    else f"{self.staging}/{table}")
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
            rows = self.spark.read.parquet(path).count()
            columns += [(table, i, f.name, f.dataType.simpleString(), rows)
                        for i, f in enumerate(schema.fields, 1)]
        return self.spark.createDataFrame(
            columns, "table_name string, position int, column_name string, data_type string, "
                     "rows bigint")


def full_load(run: Run, tickets: DataFrame, lookups: Lookups) -> tuple[load.LoadResult, DataFrame,
                                                                         Lookups]:
    """Land ``tickets``, stage the landing and the lookups, and load the star."""
    run.land(tickets)
    staged = run.stage_tickets()
    staged_lookups = run.stage_lookups(lookups)
    return run.load(staged, staged_lookups), staged, staged_lookups


def fingerprint(df: DataFrame) -> tuple[int, int, int]:
    """Row count and two order-free content hashes: equal contents give equal fingerprints."""
    cols = [F.col(c) for c in df.columns]
    row = df.agg(
        F.count(F.lit(1)),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")),
        F.sum(F.hash(*cols).cast("decimal(38,0)")),
    ).first()
    return int(row[0]), int(row[1] or 0), int(row[2] or 0)


def reload_unchanged(run: Run, tickets: DataFrame, lookups: Lookups) -> DataFrame:
    """Load twice on the same staging and compare every star table after each run."""
    spark = run.spark
    _, staged, staged_lookups = full_load(run, tickets, lookups)
    first = {t: fingerprint(run.warehouse.read(t)) for t in schemas.STAR_TABLES}
    run.load(staged, staged_lookups)
    second = {t: fingerprint(run.warehouse.read(t)) for t in schemas.STAR_TABLES}
    rows = [(t, first[t][0], second[t][0], first[t] == second[t]) for t in schemas.STAR_TABLES]
    return spark.createDataFrame(
        rows, "table_name string, rows_after_first bigint, rows_after_second bigint, "
              "unchanged boolean"
    )


def fact_keys(run: Run) -> DataFrame:
    """The ticket numbers the fact holds now, materialized so later loads do not change them."""
    return (
        run.warehouse.read("fact_parkingviolation").select("parking_violation_key").distinct()
        .checkpoint(eager=True)
    )


@dataclass
class SecondBatch:
    added: DataFrame
    batch: DataFrame
    keys_before: DataFrame
    staged: DataFrame
    result: load.LoadResult


def second_batch(run: Run, tickets: DataFrame, late: DataFrame, lookups: Lookups) -> SecondBatch:
    """Load the first batch, then land the second, restage the whole landing and load again."""
    full_load(run, tickets, lookups)
    before = fact_keys(run)
    run.land(late, after=0)
    staged = run.stage_tickets()
    result = run.load(staged, run.stage_lookups(lookups))
    added = run.warehouse.read("fact_parkingviolation").join(
        before, "parking_violation_key", "left_anti"
    )
    return SecondBatch(added=added, batch=late, keys_before=before, staged=staged, result=result)


def balance(spark: SparkSession, batch_rows: DataFrame, keys_before: DataFrame,
            loaded: int) -> tuple[int, int, int, int]:
    """Split staged rows into rows, already present, loaded and rejected (as counts)."""
    present = batch_rows.join(
        keys_before.select(F.col("parking_violation_key").alias("summons_number")),
        "summons_number", "left_semi",
    )
    rest = batch_rows.join(
        keys_before.select(F.col("parking_violation_key").alias("summons_number")),
        "summons_number", "left_anti",
    )
    rejected = star.fact_rejects(rest)
    return batch_rows.count(), present.count(), loaded, rejected.count()


def batch_counts(run: Run, tickets: DataFrame, late: DataFrame, lookups: Lookups) -> DataFrame:
    sb = second_batch(run, tickets, late, lookups)
    staged_late = landing.landed_rows(late).select(
        *[f.name for f in schemas.STAGED_SCHEMA.fields]
    )
    rows, present, loaded, rejected = balance(run.spark, staged_late, sb.keys_before,
                                              sb.result.loaded_rows)
    return run.spark.createDataFrame(
        [(rows, present, loaded, rejected, rows == present + loaded + rejected)],
        "batch_rows bigint, already_present bigint, loaded bigint, rejected bigint, "
        "balanced boolean",
    )


def reconciliation(run: Run, tickets: DataFrame, lookups: Lookups) -> DataFrame:
    """Two loads of one staging: per run, staged = loaded + already present + rejected."""
    run.land(tickets)
    staged = run.stage_tickets()
    staged_lookups = run.stage_lookups(lookups)
    out = []
    for number in (1, 2):
        before = fact_keys(run)
        result = run.load(staged, staged_lookups)
        rows, present, loaded, rejected = balance(run.spark, staged, before, result.loaded_rows)
        out.append((number, rows, loaded, present, rejected,
                    rows == loaded + present + rejected))
    return run.spark.createDataFrame(
        out, "run int, staged bigint, loaded bigint, already_present bigint, rejected bigint, "
             "balanced boolean",
    )


def replay_in_order(sequential: Run, single: Run, tickets: DataFrame, late: DataFrame,
                    lookups: Lookups) -> DataFrame:
    """Two batches loaded one after the other against both loaded together."""
    second_batch(sequential, tickets, late, lookups)
    full_load(single, tickets.unionByName(late), lookups)
    a = sequential.warehouse.read("fact_parkingviolation")
    b = single.warehouse.read("fact_parkingviolation")
    ka = a.select("parking_violation_key").distinct()
    kb = b.select("parking_violation_key").distinct()
    differ = ka.join(kb, "parking_violation_key", "left_anti").limit(1).count() + \
        kb.join(ka, "parking_violation_key", "left_anti").limit(1).count()
    return sequential.spark.createDataFrame(
        [(ka.count(), kb.count(), a.count(), b.count(), differ == 0)],
        "numbers_sequential bigint, numbers_single bigint, rows_sequential bigint, "
        "rows_single bigint, same_numbers boolean",
    )


def load_one_day(run: Run, tickets: DataFrame, lookups: Lookups, day: str) -> DataFrame:
    """Land by year/month/day, then stage and load only the partition of ``day``."""
    run.land(tickets, by_day=True)
    y, m, d = (int(p) for p in day.split("-"))
    landed = landing.read_day(run.spark, run.landing, y, m, d)
    staging = f"{run.staging}/stage_parking_violations"
    landed.select(*[f.name for f in schemas.STAGED_SCHEMA.fields]).write.mode(
        "overwrite").parquet(staging)
    staged = run.spark.read.parquet(staging)
    run.load(staged, run.stage_lookups(lookups))
    return run.warehouse.read("fact_parkingviolation")


def strict_loads(run: Run, staged: DataFrame, lookups: Lookups) -> DataFrame:
    """Strict loads of all staged tickets and of the readable ones, each into an empty star."""
    readable = star.with_reject_reason(staged).where("__reason IS NULL").select(staged.columns)
    out = []
    for name, rows in (("all", staged), ("accepted", readable)):
        part = Run(run.spark, f"{run.root}/{name}")
        path = f"{part.staging}/stage_parking_violations"
        rows.write.parquet(path)
        stage, failed = run.spark.read.parquet(path), False
        try:
            part.load(stage, lookups, strict=True)
        except load.UnreadableTickets:
            failed = True
        out.append((name, stage.count(), failed,
                    part.warehouse.read("fact_parkingviolation").count()))
    return run.spark.createDataFrame(
        out, "staging string, staged bigint, failed boolean, fact_rows bigint")


def sorted_files(df: DataFrame, sort_key: list[str]) -> DataFrame:
    """Rows that are out of sort-key order within their file (none when every file is sorted)."""
    from pyspark.sql import Window

    with_pos = df.select(*sort_key, F.col("_metadata.file_path").alias("__f"),
                         F.col("_metadata.row_index").alias("__r"))
    w = Window.partitionBy("__f").orderBy("__r")
    current = F.struct(*[F.col(c) for c in sort_key])
    prev = F.lag(current).over(w)
    return with_pos.withColumn("__prev", prev).where(F.col("__prev") > current)


def clustered_write(run: Run, built: dict[str, DataFrame]) -> DataFrame:
    """Write the nine star tables laid out by their keys and verify the layout."""
    wh = run.warehouse
    out = []
    for table in schemas.STAR_TABLES:
        df = built[table].checkpoint(eager=True)
        wh.write(table, df, "overwrite")
        back = wh.read(table)
        same = (df.exceptAll(back).limit(1).count() == 0
                and back.exceptAll(df).limit(1).count() == 0)
        ordered = sorted_files(back, schemas.STAR_KEYS[table]).limit(1).count() == 0
        out.append((table, df.count(), same, ordered))
    return run.spark.createDataFrame(
        out, "table_name string, rows bigint, same_rows boolean, sorted_files boolean"
    )
