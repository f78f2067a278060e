"""Runnable jobs: each takes a Spark session and the folder holding the source tables.

A folder holds ``tickets``, ``late_tickets`` and the five lookups as Parquet.
Report jobs build the star the way one load on an empty warehouse does
(``plans.star.build_star`` over the staged tickets) and report on it; load jobs
write real landing zones, staging and star tables under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from kerbstone import schemas, session
from kerbstone.functions import cleanse
from kerbstone.operators import dependencies, paging, profiling, quality, spelling
from kerbstone.operators import relational as rel
from kerbstone.plans import (
    bucketed,
    corrections,
    fields,
    load,
    nightly,
    reports,
    runs,
    star,
    upsert,
    withdraw,
)
from kerbstone.sources import landing, tables
from kerbstone.sources import tickets as ticket_source


def staged_tickets(spark: SparkSession, folder: str, name: str = "tickets") -> DataFrame:
    """Tickets of ``folder`` as staging holds them after landing (no files written)."""
    return ticket_source.staged_view(tables.read_tickets(spark, folder, name))


def built_star(spark: SparkSession, folder: str, with_vehicles: bool = True) -> dict[str, DataFrame]:
    """The star one load of ``folder``'s tickets and lookups produces on an empty warehouse."""
    session.configure(spark)
    session.checkpoint_root(spark)
    return star.build_star(staged_tickets(spark, folder), tables.read_lookups(spark, folder),
                           with_vehicles)


def plain_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The star without the fact's vehicle key, for reports that ask nothing about vehicles."""
    return built_star(spark, folder, with_vehicles=False)


def revenue_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_borough(plain_star(spark, folder))


def agency_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.agency_revenue_share(plain_star(spark, folder))


def cross_precinct_issuance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cross_precinct_issuance(plain_star(spark, folder))


def expired_registration_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return reports.expired_registration_tickets(plain_star(spark, folder))


def top_violations_per_borough(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_violations_per_borough(plain_star(spark, folder))


def out_of_state_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.out_of_state_share(plain_star(spark, folder))


def vehicle_age_at_ticket(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vehicle_age_at_ticket(plain_star(spark, folder))


def zone_fine_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return reports.zone_fine_uplift(plain_star(spark, folder))


def daily_revenue_rolling(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_revenue_rolling(plain_star(spark, folder))


def repeat_offender_plates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_offender_plates(plain_star(spark, folder))


def tickets_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tickets_by_hour(plain_star(spark, folder))


def tickets_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tickets_by_month(plain_star(spark, folder))


def tickets_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tickets_by_weekday_hour(plain_star(spark, folder))


def tickets_by_vehicle_color(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tickets_by_vehicle_color(built_star(spark, folder))


def tickets_by_vehicle_make(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tickets_by_vehicle_make(built_star(spark, folder))


def revenue_by_precinct_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_precinct_month(plain_star(spark, folder))


def unknown_member_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unknown_member_share(built_star(spark, folder))


def tickets_per_capita_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tickets_per_capita(plain_star(spark, folder),
                                      tables.read_lookups(spark, folder).registration_states)


def unmatched_lookup_codes(spark: SparkSession, folder: str) -> DataFrame:
    lookups = tables.read_lookups(spark, folder)
    return reports.unmatched_codes(tables.read_tickets(spark, folder), lookups.precincts,
                                   lookups.violation_codes)


def reporting_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write the summary table behind all common groupings, and read it back."""
    path = session.work_dir(spark, "cube")
    reports.reporting_cube(plain_star(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def wide_ticket_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star as one readable table, and read it back."""
    wide = reports.wide_tickets(built_star(spark, folder))
    path = session.work_dir(spark, "wide")
    wide.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- one rule at a time

def standardize_color(spark: SparkSession, folder: str) -> DataFrame:
    return fields.standardize_color(tables.read_tickets(spark, folder))


def partition_columns(spark: SparkSession, folder: str) -> DataFrame:
    return fields.partition_columns(tables.read_tickets(spark, folder))


def issue_date_key(spark: SparkSession, folder: str) -> DataFrame:
    return fields.issue_date_key(tables.read_tickets(spark, folder))


def normalize_clock(spark: SparkSession, folder: str) -> DataFrame:
    return fields.normalize_clock(tables.read_tickets(spark, folder))


def normalize_expiry(spark: SparkSession, folder: str) -> DataFrame:
    return fields.normalize_expiry(tables.read_tickets(spark, folder))


def recode_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    return fields.recode_sentinels(tables.read_tickets(spark, folder))


def compose_address(spark: SparkSession, folder: str) -> DataFrame:
    return fields.compose_address(tables.read_tickets(spark, folder))


def fine_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return fields.fine_by_zone(tables.read_tickets(spark, folder), tables.read_lookups(spark, folder))


def lookup_with_default(spark: SparkSession, folder: str) -> DataFrame:
    return fields.lookup_with_default(tables.read_tickets(spark, folder),
                                      tables.read_lookups(spark, folder))


def lookup_precinct_roles(spark: SparkSession, folder: str) -> DataFrame:
    return fields.lookup_precinct_roles(tables.read_tickets(spark, folder),
                                        tables.read_lookups(spark, folder))


def map_distinct_times(spark: SparkSession, folder: str) -> DataFrame:
    session.checkpoint_root(spark)
    return fields.map_distinct_times(tables.read_tickets(spark, folder))


def midnight_time_causes(spark: SparkSession, folder: str) -> DataFrame:
    return fields.midnight_time_causes(tables.read_tickets(spark, folder))


def color_text_review(spark: SparkSession, folder: str) -> DataFrame:
    return fields.color_text_review(tables.read_tickets(spark, folder))


def conform_ticket_schema(spark: SparkSession, folder: str) -> DataFrame:
    return ticket_source.conform(tables.read_tickets(spark, folder))


def body_style_domain(spark: SparkSession, folder: str) -> DataFrame:
    return fields.body_style_domain(staged_tickets(spark, folder),
                                    tables.read_lookups(spark, folder).vehicle_makes)


def body_style_variants(spark: SparkSession, folder: str) -> DataFrame:
    return fields.body_style_variants(staged_tickets(spark, folder),
                                      tables.read_lookups(spark, folder).vehicle_makes)


# ---------------------------------------------------------------- star tables

def _star_table(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return built_star(spark, folder)[name]
    job.__name__ = name
    job.__doc__ = f"The {name} table one load of the folder's tickets and lookups writes."
    return job


dim_borough = _star_table("dim_borough")
dim_date = _star_table("dim_date")
dim_issuingagency = _star_table("dim_issuingagency")
dim_precinct = _star_table("dim_precinct")
dim_registrationstate = _star_table("dim_registrationstate")
dim_time = _star_table("dim_time")
dim_vehicle = _star_table("dim_vehicle")
dim_violation = _star_table("dim_violation")
fact_parkingviolation = _star_table("fact_parkingviolation")
fact_rejects = _star_table("fact_rejects")


def reject_reasons_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected tickets per reason, their distinct failing texts and share of all tickets."""
    staged = staged_tickets(spark, folder)
    rejects = star.fact_rejects(staged)
    per = rejects.groupBy("reason").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct(F.coalesce(F.col("value"), F.lit("\u0000null"))).alias("__d"),
        F.max(F.col("value").isNull().cast("int")).alias("__has_null"),
    )
    total = staged.agg(F.count(F.lit(1)).alias("__total"))
    return per.crossJoin(F.broadcast(total)).select(
        "reason", F.col("tickets").cast("long"),
        F.col("__d").cast("long").alias("distinct_values"),
        (F.col("tickets") / F.col("__total")).cast("double").alias("share"),
    )


def late_batch_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per reason in the second batch beside the first, with their shares."""
    session.checkpoint_root(spark)
    return reports.compare_rejects(staged_tickets(spark, folder, "late_tickets"),
                                   staged_tickets(spark, folder))


def vehicle_make_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket makes that the vehicle lookup lacks, with their tickets."""
    make = cleanse.recode(cleanse.text_or_nan("vehicle_make"), "NaN", "")
    counted = tables.read_tickets(spark, folder).groupBy(make.alias("make")).agg(
        F.count(F.lit(1)).alias("tickets"))
    known = star.vehicle_makes(tables.read_lookups(spark, folder).vehicle_makes)
    return rel.new_rows(counted, known, "make")


def suggest_lookup_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest known spellings of every ticket make and body style that the vehicle lookup lacks."""
    session.checkpoint_root(spark)
    vehicles = tables.read_lookups(spark, folder).vehicle_makes

    def of(field: str, texts: DataFrame, column: str, *more: str) -> DataFrame:
        return texts.select(F.lit(field).alias("field"), F.col(column).alias("text"), *more)

    missing = of("vehicle_make", vehicle_make_variants(spark, folder), "make", "tickets").unionByName(
        of("vehicle_body_type", body_style_variants(spark, folder), "body_style", "tickets"))
    known = of("vehicle_make", star.vehicle_makes(vehicles), "make").unionByName(
        of("vehicle_body_type", vehicles, "body_type")).distinct()
    return spelling.nearest(missing, known).select(
        "field", F.col("text").alias("missing_text"), "suggestion", "distance", "tickets")


# ---------------------------------------------------------------- checks and profiles

def lookup_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return load.lookup_key_check(tables.read_lookups(spark, folder))


def duplicate_summons_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(tables.read_tickets(spark, folder), "summons_number")


def audit_star(spark: SparkSession, folder: str) -> DataFrame:
    return load.audit_star(built_star(spark, folder), staged_tickets(spark, folder))


def audit_user_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of one fiscal year's tickets: one row per ticket, known fines, dates and boroughs."""
    star_tables = plain_star(spark, folder)
    fact = star_tables["fact_parkingviolation"].checkpoint(eager=True)
    repeated = fact.groupBy("parking_violation_key").count().where("count > 1")
    return quality.run_checks([
        quality.Check("one_row_per_ticket", repeated, 0),
        quality.Check("fine_known", fact.where("fine_amount IS NULL"), 0),
        quality.Check("fiscal_year", fact.where("issue_date_key NOT BETWEEN 20200701 AND 20210630"), 0),
        quality.Check("boroughs", star_tables["dim_borough"], 6),
    ])


def orphan_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return load.orphan_foreign_keys(built_star(spark, folder))


def profile_ticket_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile(tables.read_tickets(spark, folder))


def candidate_key_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.candidate_keys(tables.read_tickets(spark, folder))


def approx_profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_profile(tables.read_tickets(spark, folder))


def profile_merge_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Store a profile of the first batch, then bring it up to date from the second alone."""
    profiles = session.work_dir(spark, "profiles")
    profiling.store_profile(tables.read_tickets(spark, folder), f"{profiles}/1")
    profiling.store_profile(tables.read_tickets(spark, folder, "late_tickets"), f"{profiles}/2", f"{profiles}/1")
    return profiling.read_profile(spark, f"{profiles}/2")


def approx_distinct_plates_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets and approximate distinct plates per issue month."""
    parts = cleanse.partition_columns("issue_date")
    return (
        tables.read_tickets(spark, folder)
        .select(parts["year_number"].alias("year_number"),
                parts["month_number"].alias("month_number"), "plate_id")
        .where(F.col("year_number").isNotNull())
        .groupBy("year_number", "month_number")
        .agg(F.count(F.lit(1)).alias("tickets"),
             F.approx_count_distinct("plate_id", 0.01).alias("approx_plates"))
    )


def approx_fine_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile fine per borough."""
    s = plain_star(spark, folder)
    fined = s["fact_parkingviolation"].where(F.col("fine_amount").isNotNull()).join(
        F.broadcast(s["dim_borough"]), "borough_key"
    )
    q = F.percentile_approx("fine_amount", [0.5, 0.9, 0.99], 10000)
    return fined.groupBy("borough_name").agg(
        F.count("fine_amount").alias("fines"), q.alias("__q")
    ).select("borough_name", F.col("fines").cast("long"),
             F.col("__q")[0].cast("int").alias("p50"), F.col("__q")[1].cast("int").alias("p90"),
             F.col("__q")[2].cast("int").alias("p99"))


def composite_candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest sets of raw ticket columns that identify a row."""
    session.configure(spark)
    session.checkpoint_root(spark)
    return dependencies.smallest_keys(tables.read_tickets(spark, folder))


def candidate_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ticket columns that follow from a code column and so belong in its dimension."""
    session.configure(spark)
    session.checkpoint_root(spark)
    return dependencies.dependent_columns(tables.read_tickets(spark, folder))


def approx_top_plates(spark: SparkSession, folder: str) -> DataFrame:
    hits = profiling.heavy_hitters(tables.read_tickets(spark, folder), "plate_id", 0.001)
    return hits.select("plate_id", F.col("n").cast("long").alias("approx_tickets"))


# ---------------------------------------------------------------- cursors and ranges

def next_cursor(spark: SparkSession, folder: str) -> DataFrame:
    out = None
    for name in ("tickets", "late_tickets"):
        df = tables.read_tickets(spark, folder, name).agg(
            F.lit(name).alias("table_name"), F.max("summons_number").alias("cursor"),
            F.count(F.lit(1)).alias("rows"),
        )
        out = df if out is None else out.unionByName(df)
    return out


PAGE_AFTER = 4012000000
PAGE_SIZE = 500_000


def page_after_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """The next extraction page: the smallest numbers above the cursor, in key order."""
    session.checkpoint_root(spark)
    return paging.first_rows(tables.read_tickets(spark, folder), "summons_number", PAGE_SIZE, PAGE_AFTER)


def extraction_page_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of an extraction of all tickets, for three page sizes."""
    session.checkpoint_root(spark)
    return paging.page_plan(tables.read_tickets(spark, folder), "summons_number", [5000, 50_000, PAGE_SIZE])


def read_key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """All tickets above the cursor, read as parallel disjoint key ranges."""
    return landing.key_ranges(tables.read_tickets(spark, folder), PAGE_AFTER)


def since_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Second-batch tickets above the highest number of the first batch."""
    first = tables.read_tickets(spark, folder)
    high = first.agg(F.max("summons_number")).first()[0]
    late = tables.read_tickets(spark, folder, "late_tickets")
    return late if high is None else late.where(F.col("summons_number") > F.lit(high))


def new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Second-batch rows whose number the first batch lacks (insert-only merge)."""
    return rel.new_rows(tables.read_tickets(spark, folder, "late_tickets"),
                        tables.read_tickets(spark, folder), "summons_number")


def corrections_ignored_report(spark: SparkSession, folder: str) -> DataFrame:
    return corrections.changed_columns(tables.read_tickets(spark, folder),
                                       tables.read_tickets(spark, folder, "late_tickets"))


# ---------------------------------------------------------------- keys across batches

def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicle dimension after the second batch's body styles join the first's."""
    session.checkpoint_root(spark)
    lookups = tables.read_lookups(spark, folder)
    first = star.dim_vehicle(lookups.vehicle_makes, staged_tickets(spark, folder))
    first = first.checkpoint(eager=True)
    late = staged_tickets(spark, folder, "late_tickets")
    return first.unionByName(star.dim_vehicle_new(lookups.vehicle_makes, late, first))


def fact_upsert_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after merging the second batch as an upsert: latest accepted version wins."""
    session.configure(spark)
    return upsert.merge_batches(
        ordered_staged(spark, folder, "tickets", 0),
        ordered_staged(spark, folder, "late_tickets", 1), tables.read_lookups(spark, folder),
        session.work_dir(spark, "upsert"),
    )


def ordered_staged(spark: SparkSession, folder: str, name: str, batch: int) -> DataFrame:
    """Staged tickets with their arrival order: batch, then position in the table's files."""
    raw = tables.read_tickets(spark, folder, name).withColumns({
        upsert.ORDER_BATCH: F.lit(batch),
        upsert.ORDER_FILE: F.col("_metadata.file_path"),
        upsert.ORDER_ROW: F.col("_metadata.row_index"),
    })
    return ticket_source.staged_view(raw, keep=upsert.ORDER_COLUMNS)


# ---------------------------------------------------------------- landing, staging and loads

def _run(spark: SparkSession, purpose: str) -> runs.Run:
    session.configure(spark)
    return runs.Run(spark, session.work_dir(spark, purpose))


def extract_land_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Land every ticket page by page, then read the landing zone back."""
    run = _run(spark, "extract")
    run.land(tables.read_tickets(spark, folder))
    return landing.read_landing(spark, run.landing)


def resume_extract_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Land one page, stop, then restart from the landing's highest number to the end."""
    run = _run(spark, "resume")
    source = tables.read_tickets(spark, folder)
    page = max(1, source.count() // 3)
    run.land(source, page_size=page, stop_after_pages=1)
    landing.resume_extract(spark, source, run.landing, page_size=page)
    return landing.read_landing(spark, run.landing)


def stage_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Land the tickets, then replace the staging table with the whole landing history."""
    run = _run(spark, "stage")
    run.land(tables.read_tickets(spark, folder))
    run.stage_tickets()
    return run.stage_tickets()


def stage_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lookups as CSV, stage them twice, and compare with the source tables."""
    run = _run(spark, "lookups")
    source = tables.read_lookups(spark, folder)
    run.stage_lookups(source)
    staged = run.stage_lookups(source).as_dict()
    out = []
    for name, table in schemas.LOOKUP_STAGING_TABLES.items():
        cols = [f.name for f in schemas.LOOKUP_SCHEMAS[name].fields]
        expected = source.as_dict()[name].select(
            *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in cols]
        )
        got = staged[name]
        same = (expected.exceptAll(got).limit(1).count() == 0
                and got.exceptAll(expected).limit(1).count() == 0)
        out.append((table, got.count(), same))
    return spark.createDataFrame(out, "table_name string, rows bigint, matches boolean")


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Land, stage and load the tickets and lookups into an empty star; return the audit."""
    run = _run(spark, "load")
    result, _, _ = runs.full_load(run, tables.read_tickets(spark, folder),
                                  tables.read_lookups(spark, folder))
    return result.audit


def load_star_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Load all tickets, then only the readable ones, so that an unreadable one stops the load."""
    return runs.strict_loads(_run(spark, "strict"), staged_tickets(spark, folder),
                             tables.read_lookups(spark, folder))


def create_star_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Replace staged lookups and all other tables of a run by empty ones."""
    run = _run(spark, "create")
    run.stage_lookups(tables.read_lookups(spark, folder))
    return run.create_tables()


def reload_star_unchanged(spark: SparkSession, folder: str) -> DataFrame:
    return runs.reload_unchanged(_run(spark, "reload"), tables.read_tickets(spark, folder),
                                 tables.read_lookups(spark, folder))


def incremental_load_second_batch(spark: SparkSession, folder: str) -> DataFrame:
    sb = runs.second_batch(_run(spark, "second"), tables.read_tickets(spark, folder),
                           tables.read_tickets(spark, folder, "late_tickets"),
                           tables.read_lookups(spark, folder))
    return sb.added


def withdraw_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load both batches, then take the second one back; report each month that it touched."""
    run = _run(spark, "withdraw")
    late = tables.read_tickets(spark, folder, "late_tickets")
    runs.second_batch(run, tables.read_tickets(spark, folder), late, tables.read_lookups(spark, folder))
    return withdraw.withdraw(run, late)


TICKETS_PER_BUCKET = 2_000_000


def bucketed_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load two batches into tables bucketed by ticket number; return the facts the second one added."""
    root = _run(spark, "bucketed").root
    tickets = staged_tickets(spark, folder)
    buckets = max(spark.sparkContext.defaultParallelism, tickets.count() // TICKETS_PER_BUCKET)
    store = bucketed.BucketedStore(spark, root, root.rsplit("/", 1)[1].replace("-", "_"), buckets)
    store.create()
    for batch in (tickets, staged_tickets(spark, folder, "late_tickets")):
        store.stage(batch)
        added = store.load(tables.read_lookups(spark, folder))
    store.unregister()
    return added


def locate_load_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket numbers that staging and fact hold on different numbers of rows after two batches."""
    run = _run(spark, "locate")
    sb = runs.second_batch(run, tables.read_tickets(spark, folder), tables.read_tickets(spark, folder, "late_tickets"),
                           tables.read_lookups(spark, folder))
    return quality.count_differences(sb.staged, run.warehouse.read("fact_parkingviolation"), "summons_number",
                                     ("staged_rows", "fact_rows"))


def nightly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the first batch, then only the second batch's newer tickets; report each issue day."""
    run = _run(spark, "nightly")
    lookups = tables.read_lookups(spark, folder)
    runs.full_load(run, tables.read_tickets(spark, folder), lookups)
    return nightly.load_night(run, tables.read_tickets(spark, folder, "late_tickets"), lookups).days


def batch_counts_check(spark: SparkSession, folder: str) -> DataFrame:
    return runs.batch_counts(_run(spark, "batch"), tables.read_tickets(spark, folder),
                             tables.read_tickets(spark, folder, "late_tickets"),
                             tables.read_lookups(spark, folder))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return runs.reconciliation(_run(spark, "reconcile"), tables.read_tickets(spark, folder),
                               tables.read_lookups(spark, folder))


def replay_batches_in_order(spark: SparkSession, folder: str) -> DataFrame:
    return runs.replay_in_order(_run(spark, "replay-a"), _run(spark, "replay-b"),
                                tables.read_tickets(spark, folder),
                                tables.read_tickets(spark, folder, "late_tickets"),
                                tables.read_lookups(spark, folder))


ONE_DAY = "2020-12-01"


def load_one_day_partition(spark: SparkSession, folder: str) -> DataFrame:
    return runs.load_one_day(_run(spark, "day"), tables.read_tickets(spark, folder),
                             tables.read_lookups(spark, folder), ONE_DAY)


def fact_clustered_write(spark: SparkSession, folder: str) -> DataFrame:
    return runs.clustered_write(_run(spark, "clustered"), built_star(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Statements of what the jobs above return, over views named after the source tables.

_ALL_FIELDS = ", ".join(schemas.TICKET_FIELDS)

NEXT_CURSOR_SQL = """
SELECT 'tickets' AS table_name, max(summons_number) AS cursor, count(*) AS rows FROM tickets
UNION ALL
SELECT 'late_tickets', max(summons_number), count(*) FROM late_tickets
"""

PAGE_AFTER_CURSOR_SQL = f"""
SELECT {_ALL_FIELDS} FROM tickets WHERE summons_number > {PAGE_AFTER}
ORDER BY summons_number LIMIT {PAGE_SIZE}
"""

READ_KEY_RANGES_SQL = f"""
SELECT {_ALL_FIELDS} FROM tickets WHERE summons_number > {PAGE_AFTER}
"""

SINCE_HIGH_WATER_SQL = f"""
SELECT {_ALL_FIELDS} FROM late_tickets
WHERE summons_number > (SELECT max(summons_number) FROM tickets)
"""

NEW_ROWS_SQL = f"""
SELECT {_ALL_FIELDS} FROM late_tickets l
WHERE NOT EXISTS (SELECT 1 FROM tickets t WHERE t.summons_number = l.summons_number)
"""

LOOKUP_KEY_CHECK_SQL = """
SELECT 'agencies' AS lookup, agency_code AS code, count(*) AS copies
FROM agencies GROUP BY agency_code HAVING count(*) > 1
UNION ALL
SELECT 'precincts', precinct_code, count(*) FROM precincts GROUP BY precinct_code
HAVING count(*) > 1
UNION ALL
SELECT 'violation_codes', violation_code, count(*) FROM violation_codes GROUP BY violation_code
HAVING count(*) > 1
UNION ALL
SELECT 'registration_states', postal_code, count(*) FROM registration_states
WHERE postal_code IS NOT NULL AND postal_code <> '' GROUP BY postal_code HAVING count(*) > 1
"""

DUPLICATE_SUMMONS_CHECK_SQL = f"""
WITH versions AS (SELECT {_ALL_FIELDS}, count(*) AS n FROM tickets GROUP BY ALL)
SELECT summons_number, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions,
       count(*) > 1 AS conflicting
FROM versions GROUP BY summons_number HAVING sum(n) > 1
"""

CONFORM_TICKET_SCHEMA_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 'NaN') AS {c}" if c in schemas.NAN_FILLED_FIELDS else c
    for c in schemas.TICKET_FIELDS
) + " FROM tickets"

_AS_TEXT = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in schemas.TICKET_FIELDS)
_CELLS = f"""
cells AS (
  UNPIVOT (SELECT {_AS_TEXT} FROM tickets) ON COLUMNS(*) INTO NAME column_name VALUE value
),
counted AS (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL),
rows_ AS (SELECT count(*) AS total FROM tickets)"""

PROFILE_TICKET_COLUMNS_SQL = f"""
WITH {_CELLS}
SELECT column_name,
       CAST(sum(n) AS BIGINT) AS non_null,
       CAST((SELECT total FROM rows_) - sum(n) AS BIGINT) AS nulls,
       CAST(coalesce(sum(n) FILTER (WHERE value = 'NaN'), 0) AS BIGINT) AS nan_text,
       CAST(coalesce(sum(n) FILTER (WHERE value = ''), 0) AS BIGINT) AS empty_text,
       CAST(count(*) AS BIGINT) AS distinct_values
FROM counted GROUP BY column_name
"""

CANDIDATE_KEY_COLUMNS_SQL = f"""
WITH {_CELLS}
SELECT column_name, CAST(count(*) AS BIGINT) AS distinct_values,
       count(*) / (SELECT total FROM rows_) AS distinct_ratio,
       (sum(n) = (SELECT total FROM rows_) AND max(n) <= 1) AS is_candidate_key
FROM counted GROUP BY column_name
"""

def _assign_surrogate_keys_sql() -> str:
    first = star.dim_vehicle_sql_cte()
    colors = ", ".join(f"('{c}', '{d}')" for c, d in cleanse.COLOR_CODES)
    return f"""
WITH {first.strip()},
late_bodies AS (
  SELECT DISTINCT coalesce(vehicle_body_type, 'NaN') AS body_style FROM late_tickets
  WHERE coalesce(vehicle_body_type, 'NaN') NOT IN (SELECT body_style FROM bodies)
),
new_members AS (
  SELECT 'VEH' AS vehicle_code, m.make, b.body_style, c.color_code, c.color_description
  FROM makes m, late_bodies b, (VALUES {colors}) c(color_code, color_description)
)
SELECT * FROM dim_vehicle
UNION ALL
SELECT CAST((SELECT max(vehicle_key) FROM dim_vehicle)
            + row_number() OVER (ORDER BY make, body_style, color_code) AS INTEGER),
       vehicle_code, make, body_style, color_code, color_description
FROM new_members
"""


ASSIGN_SURROGATE_KEYS_SQL = _assign_surrogate_keys_sql()
