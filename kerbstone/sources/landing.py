"""The landing zone: raw tickets as JSON Lines in year/month folders, append-only.

Extraction walks the ticket source in ascending key pages above a cursor. A
page holds up to ``page_size`` tickets and always ends after the last copy of
its highest number, so no run of equal numbers is ever split between pages and
a restart from the landing's highest number neither loses nor doubles a row. All
pages are planned in one pass over the keys.
A Spark write job lands all pages that are asked for. Spark's commit protocol publishes a
job's files only when the job succeeds, so an interrupted extraction leaves nothing visible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from kerbstone import schemas, session
from kerbstone.functions import cleanse
from kerbstone.operators import paging
from kerbstone.operators import relational as rel
from kerbstone.sources import tickets as ticket_source

KEY = schemas.TICKET_KEY
DAY_PARTITION = "day_number"
# About 150 MB of JSON, before compression.
TICKETS_PER_FILE = 250_000
# Rows written where they are read make files of at least this part of TICKETS_PER_FILE on average.
LEAST_FILE_PART = 4
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 50
JSON_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Write jobs of one extraction. Each reads the whole source anew and adds a file to nearly every
# folder, and mistyped dates make many folders. More jobs let a restart repeat less.
MAX_WRITES = 1
TICKETS_PER_RANGE = 1_000_000
# Spark reads a gzip file in one piece. With its own settings a task gets several of the largest
# files, which take longer than all others together; so a task gets one of them, or some small ones.
READ_CONF = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.files.openCostInBytes": "1m"}


def landed_rows(records: DataFrame, by_day: bool = False) -> DataFrame:
    """Records conformed and enriched the way the landing zone stores them."""
    out = ticket_source.enrich(ticket_source.conform(records))
    if by_day:
        out = out.withColumn(
            DAY_PARTITION, F.dayofmonth(cleanse.issue_timestamp("issue_date"))
        )
    return out


def folder_sizes(landed: DataFrame, partitions: Sequence[str]) -> DataFrame:
    """Rows of each folder, in ``rows``."""
    return landed.groupBy(*partitions).agg(F.count(F.lit(1)).alias("rows"))


def by_folder(landed: DataFrame, partitions: Sequence[str], sizes: DataFrame | None = None,
              once: bool = False) -> DataFrame:
    """Deal rows out so that each folder gets few files, of ``TICKETS_PER_FILE`` tickets where it has more.

    A folder with more tickets is split by ticket number, so many tasks write a large month, and
    more tickets make more tasks, not larger ones. A folder so large that every task that reads
    ``landed`` finds a good part of a file for it is not dealt out: its rows are written where they
    are read. ``sizes`` may pass ``folder_sizes`` that are known. With ``once``, equal rows
    are kept once; they have to meet in the same task, so all folders are dealt out.
    """
    sizes = (folder_sizes(landed, partitions) if sizes is None else sizes).select(
        *partitions, "rows", F.ceil(F.col("rows") / TICKETS_PER_FILE).alias("__files")).checkpoint(eager=True)
    if not once:
        least = landed.rdd.getNumPartitions() * TICKETS_PER_FILE // LEAST_FILE_PART
        large = sizes.where((F.col("rows") >= least) & (F.col("__files") > 1)).select(*partitions)
        if large.limit(1).count():
            others = rel.join_null_safe(sizes, large, partitions, "left_anti")
            in_place = rel.join_null_safe(landed, large, partitions, "left_semi")
            return in_place.unionByName(
                _dealt(rel.join_null_safe(landed, large, partitions, "left_anti"), partitions, others, once))
    return _dealt(landed, partitions, sizes, once)


def _dealt(landed: DataFrame, partitions: Sequence[str], sizes: DataFrame, once: bool) -> DataFrame:
    rows = sizes.agg(F.sum("rows")).first()[0] or 0
    sized = rel.join_null_safe(landed, sizes.where("__files > 1").drop("rows"), partitions, "left").withColumn(
        "__file", F.pmod(F.xxhash64(KEY), F.coalesce("__files", F.lit(1)))).drop("__files")
    tasks = max(landed.sparkSession.sparkContext.defaultParallelism, -(-rows // TICKETS_PER_FILE))
    dealt = sized.repartition(tasks, *partitions, "__file")
    return (dealt.distinct() if once else dealt).sortWithinPartitions(*partitions, "__file").drop("__file")


def write_folders(rows: DataFrame, path: str, partitions: Sequence[str], mode: str = "append") -> None:
    """Write dealt rows as compressed JSON Lines; ``overwrite`` replaces only folders that get rows.

    A task keeps the files of several folders open, so that rows need no sorting by folder.
    What was shuffled for the rows is deleted once they are written.
    """
    with session.settings(rows.sparkSession, {OPEN_FILES: MAX_OPEN_FILES, session.DELETES_SHUFFLED: "true"}):
        rows.write.mode(mode).options(**JSON_OPTIONS).option(
            "partitionOverwriteMode", "dynamic").partitionBy(*partitions).json(path)


def write_landing(landed: DataFrame, path: str, partitions: Sequence[str]) -> None:
    """Append landed rows as JSON Lines partitioned into folders by ``partitions``."""
    write_folders(by_folder(landed, partitions), path, partitions)


def landing_schema(by_day: bool = False) -> T.StructType:
    fields = list(schemas.LANDED_SCHEMA.fields)
    if by_day:
        fields.append(T.StructField(DAY_PARTITION, T.IntegerType()))
    return T.StructType(fields)


def read_landing(spark: SparkSession, path: str, by_day: bool = False) -> DataFrame:
    """Read the landing zone by field name; partition columns come back from folder names."""
    return spark.read.schema(landing_schema(by_day)).json(path)


def read_day(spark: SparkSession, path: str, year: int, month: int, day: int) -> DataFrame:
    """Read one day of a landing by day from its folder alone; other folders are not even listed."""
    folder = f"{path}/year_number={year}/month_number={month}/{DAY_PARTITION}={day}"
    schema = landing_schema(by_day=True)
    try:
        return spark.read.schema(schema).option("basePath", path).json(folder)
    except AnalysisException as err:  # a day without tickets has no folder
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def landing_high_water(spark: SparkSession, path: str) -> int | None:
    """Highest ticket number already landed, or None for an empty or missing landing."""
    try:
        landed = read_landing(spark, path)
    except Exception as err:  # a landing that was never written has no path yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return landed.agg(F.max(KEY)).first()[0]


def extract_land(
    source: DataFrame,
    landing: str,
    after: int = 0,
    page_size: int = 500_000,
    by_day: bool = False,
    stop_after_pages: int | None = None,
) -> list[int]:
    """Land every source row above ``after``, page by page; return the cursor after each page.

    The loop ends when no rows are left, or after ``stop_after_pages`` pages
    (an interrupted run, to be finished by ``resume_extract``). Pages are
    selected with a key-range filter, which Parquet sources push down to skip
    row groups outside the range. At most ``MAX_WRITES`` jobs land them, so
    the number of scans and files does not grow with the number of pages.
    """
    partitions = schemas.PARTITION_COLUMNS + ([DAY_PARTITION] if by_day else [])
    plan = paging.page_plan(source, KEY, [page_size], after)
    pages = [(p["after_number"], p["up_to_number"]) for p in plan.orderBy("page").collect()]
    pages = pages[:stop_after_pages]
    together = max(1, -(-len(pages) // MAX_WRITES))
    for first in range(0, len(pages), together):
        run = pages[first:first + together]
        rows = source.where((F.col(KEY) > run[0][0]) & (F.col(KEY) <= run[-1][1]))
        write_landing(landed_rows(rows, by_day), landing, partitions)
    return [high for _, high in pages]


def resume_extract(spark: SparkSession, source: DataFrame, landing: str,
                   page_size: int = 500_000) -> list[int]:
    """Finish an interrupted extraction from the landing's highest ticket number."""
    high = landing_high_water(spark, landing)
    return extract_land(source, landing, after=0 if high is None else high, page_size=page_size)


def stage_tickets(spark: SparkSession, landing: str, staging: str) -> DataFrame:
    """Replace the staging table with the whole landing history, read by field name.

    ``violation_post_code`` has no staging column and is dropped.
    """
    staged = read_landing(spark, landing).select(
        *[f.name for f in schemas.STAGED_SCHEMA.fields]
    )
    with session.settings(spark, READ_CONF):
        staged.write.mode("overwrite").parquet(staging)
    return spark.read.parquet(staging)


def key_ranges(source: DataFrame, after: int, ranges: int | None = None) -> DataFrame:
    """Rows above ``after``, each once, in disjoint ranges of numbers that are worked on in parallel.

    One scan with a pushed-down filter reads them; Spark chooses where ranges split. Without
    ``ranges``, their number grows with the rows, so that no task reads more than it can hold.
    """
    above = source.where(F.col(KEY) > after)
    if ranges is None:
        ranges = max(source.sparkSession.sparkContext.defaultParallelism, -(-above.count() // TICKETS_PER_RANGE))
    return above.repartitionByRange(ranges, KEY)


def compact(spark: SparkSession, path: str) -> DataFrame:
    """Keep each distinct landed row once and merge small files, month by month.

    Only months that hold copies or more files than they need are written anew, so a second
    run writes nothing. Copies are counted by hashes, and whole rows are compared where
    months are written. Returns ``year_number, month_number, rows_before, rows_after`` for
    every month.
    """
    months = schemas.PARTITION_COLUMNS
    landed = read_landing(spark, path)
    # NULL differs from every text; two hashes together tell all rows apart.
    texts = [x for c in landed.columns for x in (F.col(c).isNull(), F.col(c))]
    same = landed.groupBy(*months, F.xxhash64(F.lit(1), *texts), F.xxhash64(F.lit(2), *texts)).agg(
        F.count(F.lit(1)).alias("n"))
    rows = same.groupBy(*months).agg(F.sum("n").alias("rows_before"), F.count(F.lit(1)).alias("rows_after"))
    files = landed.groupBy(*months).agg(F.count_distinct("_metadata.file_path").alias("files"))
    found = rel.join_null_safe(rows, files, months).select(
        *months, "rows_before", "rows_after", "files").checkpoint(eager=True)
    stale = found.where((F.col("rows_before") > F.col("rows_after"))
                        | (F.col("files") > F.ceil(F.col("rows_after") / TICKETS_PER_FILE)))
    if stale.limit(1).count():
        kept = rel.join_null_safe(landed, stale.select(*months), months, "left_semi")
        sizes = stale.select(*months, F.col("rows_after").alias("rows"))
        write_folders(by_folder(kept, months, sizes, once=True), path, months, "overwrite")
    return found.drop("files")


def landed_sql(with_post_code: bool = True) -> str:
    """Reference SQL (DuckDB) of the landing zone's rows for a ``tickets`` view."""
    from kerbstone.plans.fields import COLOR_CASE_SQL

    cols = [
        f"coalesce({c}, 'NaN') AS {c}" if c in schemas.NAN_FILLED_FIELDS else c
        for c in schemas.TICKET_FIELDS
        if with_post_code or c != "violation_post_code"
    ]
    return f"""
SELECT {", ".join(cols)},
       {COLOR_CASE_SQL.format(c="vehicle_color")} AS vehicle_color_standardized,
       CAST(year(TRY_CAST(issue_date AS TIMESTAMP)) AS INTEGER) AS year_number,
       CAST(month(TRY_CAST(issue_date AS TIMESTAMP)) AS INTEGER) AS month_number
FROM tickets
"""
