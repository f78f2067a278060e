"""Loading the star into a warehouse folder of Parquet tables, and auditing it.

Order of one load: check lookup keys (a duplicate code would multiply fact rows,
so it stops the load before anything is written); seed the unknown vehicle;
replace the five refreshed dimensions; add new members to the vehicle, time and
date dimensions; append the fact rows of ticket numbers not loaded yet; keep the
rejected tickets; audit. Dimensions are written before the fact reads them.
Parquet has no transactions, so one writer per warehouse is assumed; every step
is safe to repeat, because appends only add keys that are absent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from kerbstone import schemas
from kerbstone.operators import quality
from kerbstone.operators import relational as rel
from kerbstone.plans import star
from kerbstone.plans.star import Lookups

REFRESHED = ["dim_registrationstate", "dim_violation", "dim_borough", "dim_precinct",
             "dim_issuingagency"]
ACCUMULATED = ["dim_vehicle", "dim_time", "dim_date"]

REFERENCES = [
    quality.Reference("Q2", "borough_key", "dim_borough", "borough_key",
                      "every fact borough_key is in dim_borough"),
    quality.Reference("Q3", "issue_date_key", "dim_date", "date_key",
                      "every fact issue_date_key is in dim_date"),
    quality.Reference("Q4", "vehicle_expiration_date_key", "dim_date", "date_key",
                      "every fact vehicle_expiration_date_key is in dim_date"),
    quality.Reference("Q5", "issuing_agency_key", "dim_issuingagency", "issuing_agency_key",
                      "every fact issuing_agency_key is in dim_issuingagency"),
    quality.Reference("Q6", "issuer_precinct_key", "dim_precinct", "precinct_key",
                      "every fact issuer_precinct_key is in dim_precinct"),
    quality.Reference("Q7", "violation_precinct_key", "dim_precinct", "precinct_key",
                      "every fact violation_precinct_key is in dim_precinct"),
    quality.Reference("Q8", "registration_state_key", "dim_registrationstate",
                      "registration_state_key",
                      "every fact registration_state_key is in dim_registrationstate"),
    quality.Reference("Q9", "time_key", "dim_time", "time_key",
                      "every fact time_key is in dim_time"),
    quality.Reference("Q10", "vehicle_key", "dim_vehicle", "vehicle_key",
                      "every fact vehicle_key is in dim_vehicle"),
    quality.Reference("Q11", "violation_key", "dim_violation", "violation_key",
                      "every fact violation_key is in dim_violation"),
]


def lookup_key_check(lookups: Lookups) -> DataFrame:
    """Lookup codes on more than one row: (lookup, code, copies). Any row stops a load."""
    states = lookups.registration_states.where(
        F.col("postal_code").isNotNull() & (F.col("postal_code") != "")
    )
    return quality.duplicate_codes({
        "agencies": (lookups.agencies, "agency_code"),
        "precincts": (lookups.precincts, "precinct_code"),
        "violation_codes": (lookups.violation_codes, "violation_code"),
        "registration_states": (states, "postal_code"),
    })


@dataclass
class Warehouse:
    """A folder of star tables, one Parquet table per subfolder."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame:
        """The table's current rows; an empty table of the declared schema if never written."""
        schema = {
            "fact_parkingviolation": schemas.FACT_SCHEMA, "fact_rejects": schemas.REJECT_SCHEMA,
        }.get(table) or schemas.DIM_SCHEMAS[table]
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)

    def write(self, table: str, df: DataFrame, mode: str) -> None:
        """Write laid out by the table's declared keys.

        Dimensions are hash-distributed by their key and every file is sorted by
        the table's sort key, so Parquet min/max statistics let key-range reads
        (such as the fact's insert-only anti-join) skip row groups.
        """
        sort_key = schemas.STAR_KEYS.get(table, ["summons_number"])
        if table in schemas.DIM_SCHEMAS:
            df = df.repartition(schemas.DIM_SCHEMAS[table].fields[0].name)
        df.sortWithinPartitions(*sort_key).write.mode(mode).parquet(self.path(table))

    def star(self) -> dict[str, DataFrame]:
        return {t: self.read(t) for t in schemas.STAR_TABLES}


@dataclass
class LoadResult:
    audit: DataFrame
    staged_rows: int
    loaded_rows: int
    fact_rows_before: int


def audit_star(tables: dict[str, DataFrame], staged: DataFrame) -> DataFrame:
    """The eleven checks: fact and staging counts match, and ten references hold."""
    fact = tables["fact_parkingviolation"]
    counts = quality.count_match("Q1", "fact row count equals staging row count", fact, staged)
    orphan_rows = quality.orphans(fact, tables, REFERENCES)
    return quality.audit(counts, orphan_rows, REFERENCES)


def orphan_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.orphans(tables["fact_parkingviolation"], tables, REFERENCES)


class UnreadableTickets(ValueError):
    """Staged tickets that the fact cannot hold, found by a strict load."""


def check_lookups(lookups: Lookups) -> None:
    """Stop before anything is written if a lookup code would multiply fact rows."""
    found = [tuple(r) for r in lookup_key_check(lookups).limit(10).collect()]
    if found:
        raise ValueError(f"duplicate lookup codes would multiply fact rows: {found}")


def refresh_dimensions(lookups: Lookups, warehouse: Warehouse) -> None:
    """Replace the five dimensions that follow their lookups."""
    warehouse.write("dim_registrationstate",
                    star.dim_registrationstate(lookups.registration_states), "overwrite")
    warehouse.write("dim_violation", star.dim_violation(lookups.violation_codes), "overwrite")
    warehouse.write("dim_borough", star.dim_borough(lookups.precincts), "overwrite")
    warehouse.write("dim_precinct", star.dim_precinct(lookups.precincts), "overwrite")
    warehouse.write("dim_issuingagency", star.dim_issuingagency(lookups.agencies), "overwrite")


def add_members(staged: DataFrame, lookups: Lookups, warehouse: Warehouse) -> None:
    """Add the vehicles, times and dates that ``staged`` brings; existing keys stay."""
    seed = rel.seed_if_empty(warehouse.read("dim_vehicle"), star.vehicle_seed(warehouse.spark))
    if seed.limit(1).count() > 0:
        warehouse.write("dim_vehicle", seed, "append")
    new_vehicles = star.dim_vehicle_new(lookups.vehicle_makes, staged,
                                        warehouse.read("dim_vehicle"))
    warehouse.write("dim_vehicle", new_vehicles, "append")
    new_times = star.dim_time(staged, warehouse.read("dim_time")).checkpoint(eager=True)
    warehouse.write("dim_time", new_times, "append")
    new_dates = star.dim_date(staged, warehouse.read("dim_date")).checkpoint(eager=True)
    warehouse.write("dim_date", new_dates, "append")


def append_facts(staged: DataFrame, reasoned: DataFrame, lookups: Lookups,
                 warehouse: Warehouse) -> None:
    """Append accepted tickets whose number the fact lacks.

    Loaded tickets leave before any lookup; ranges of keys keep the fact's files apart.
    """
    loaded = warehouse.read("fact_parkingviolation").select(
        F.col("parking_violation_key").alias(schemas.TICKET_KEY))
    fresh = rel.new_rows_by_range(
        reasoned, loaded, schemas.TICKET_KEY, keys=staged).repartitionByRange(schemas.TICKET_KEY)
    rows = star.fact_rows(staged, lookups.precincts, lookups.violation_codes,
                          warehouse.read("dim_borough"), warehouse.read("dim_vehicle"),
                          reasoned=fresh)
    warehouse.write("fact_parkingviolation", rows, "append")


def load_star(staged: DataFrame, lookups: Lookups, warehouse: Warehouse,
              strict: bool = False) -> LoadResult:
    """Run one whole load of ``staged`` tickets into ``warehouse`` and audit the result.

    Failed checks are reported in the audit and never stop the load. Duplicate
    lookup codes stop it before anything is written, and so does an unreadable
    ticket if the load is ``strict``; otherwise such tickets go to the rejects.
    """
    check_lookups(lookups)
    reasoned = star.with_reject_reason(staged)
    if strict:
        found = [tuple(r) for r in star.fact_rejects(staged, reasoned).limit(10).collect()]
        if found:
            raise UnreadableTickets(f"tickets that cannot be loaded: {found}")

    refresh_dimensions(lookups, warehouse)
    add_members(staged, lookups, warehouse)
    before = warehouse.read("fact_parkingviolation").count()
    append_facts(staged, reasoned, lookups, warehouse)
    after = warehouse.read("fact_parkingviolation").count()
    warehouse.write("fact_rejects", star.fact_rejects(staged, reasoned), "overwrite")

    audit = audit_star(warehouse.star(), staged).checkpoint(eager=True)
    return LoadResult(audit=audit, staged_rows=staged.count(), loaded_rows=after - before,
                      fact_rows_before=before)
