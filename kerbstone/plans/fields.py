"""Field-level views of raw tickets: each cleansing rule applied on its own.

These expose one rule at a time over whole ticket tables, for checking rules
and for reviewing how the raw text maps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import cleanse
from kerbstone.operators import relational as rel
from kerbstone.plans import star
from kerbstone.plans.star import Lookups


def standardize_color(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        "summons_number", "vehicle_color", cleanse.color_code("vehicle_color").alias("color_code")
    )


def partition_columns(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        "summons_number", "issue_date",
        *[c.alias(n) for n, c in cleanse.partition_columns("issue_date").items()],
    )


def issue_date_key(tickets: DataFrame) -> DataFrame:
    return tickets.select("summons_number", cleanse.date_key("issue_date").alias("issue_date_key"))


def normalize_clock(tickets: DataFrame) -> DataFrame:
    """Each distinct clock text (NULL read as 'NaN') with its minute of day or rejection."""
    texts = tickets.select(cleanse.text_or_nan("violation_time").alias("violation_time")).distinct()
    return cleanse.with_clock(texts, "violation_time", "time_key", "rejected")


def normalize_expiry(tickets: DataFrame) -> DataFrame:
    """Each distinct expiry text, NULL included, with its key, calendar date or rejection."""
    texts = tickets.select("vehicle_expiration_date").distinct()
    out = cleanse.with_expiry(texts, "vehicle_expiration_date", "expiry_key", "rejected")
    return out.select(
        "vehicle_expiration_date", "expiry_key",
        cleanse.key_to_date(F.col("expiry_key")).alias("calendar_date"), "rejected",
    )


def recode_sentinels(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        "summons_number",
        cleanse.recode("registration_state", "99", "UK").alias("registration_state_key"),
        cleanse.recode("plate_type", "999", "UNK").alias("plate_type"),
        cleanse.recode(cleanse.text_or_nan("vehicle_make"), "NaN", "").alias("vehicle_make"),
    )


def compose_address(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        "summons_number",
        cleanse.address("house_number", "street_name").alias("violation_address"),
    )


def fine_by_zone(tickets: DataFrame, lookups: Lookups) -> DataFrame:
    """The fine of every ticket by the zone of its violation precinct."""
    t = rel.lookup(tickets, lookups.violation_codes, "violation_code", "violation_code", {
        "__fine_zone": "fine_amount_96th_st_below", "__fine_other": "fine_amount_other",
    })
    t = rel.lookup(t, lookups.precincts, "violation_precinct", "precinct_code", {
        "__flag": "flag_below_96th",
    })
    return t.select(
        "summons_number",
        cleanse.fine_by_zone(F.col("__flag"), F.col("__fine_zone"), F.col("__fine_other"))
        .alias("fine_amount"),
    )


def lookup_with_default(tickets: DataFrame, lookups: Lookups) -> DataFrame:
    t = rel.lookup(tickets, lookups.violation_codes, "violation_code", "violation_code", {
        "__code": "violation_code", "violation_description": "violation_description",
    })
    return t.select(
        "summons_number", "violation_code",
        F.coalesce(F.col("__code").cast("int"), F.lit(0)).alias("violation_key"),
        "violation_description",
    )


def lookup_precinct_roles(tickets: DataFrame, lookups: Lookups) -> DataFrame:
    """Precinct keys of the violation place and of the issuer, and the place's borough."""
    borough = star.dim_borough(lookups.precincts)
    t = rel.lookup(tickets, lookups.precincts, "violation_precinct", "precinct_code", {
        "__vp": "precinct_code", "__vp_borough": "borough",
    })
    t = rel.lookup(t, lookups.precincts, "issuer_precinct", "precinct_code", {"__ip": "precinct_code"})
    t = rel.lookup(t, borough, "__vp_borough", "borough_name", {"borough_key": "borough_key"},
                   defaults={"borough_key": 0})
    return t.select(
        "summons_number",
        F.coalesce(F.col("__vp").cast("int"), F.lit(0)).alias("violation_precinct_key"),
        F.coalesce(F.col("__ip").cast("int"), F.lit(0)).alias("issuer_precinct_key"),
        F.col("borough_key").cast("int"),
    )


def map_distinct_times(tickets: DataFrame) -> DataFrame:
    """Minute of day per ticket, computed once per distinct text; NULL or rejected drop out."""
    t = tickets.where(F.col("violation_time").isNotNull())
    t = rel.derive_per_distinct(
        t, ["violation_time"], lambda d: cleanse.with_clock(d, "violation_time", "time_key"),
        ["time_key"],
    )
    return t.where(F.col("time_key").isNotNull()).select("summons_number", "violation_time",
                                                           "time_key")


def midnight_time_causes(tickets: DataFrame) -> DataFrame:
    """Tickets timed at minute 0: true midnight versus unreadable text that fell back to 0000."""
    texts = tickets.groupBy(cleanse.text_or_nan("violation_time").alias("violation_time")).agg(
        F.count(F.lit(1)).alias("n")
    )
    keyed = cleanse.with_clock(texts, "violation_time", "time_key").checkpoint(eager=True)
    last = F.right(F.col("violation_time"), F.lit(1))
    fallback = ~(last.rlike("^[0-9AP]$"))
    return keyed.where(F.col("time_key") == 0).groupBy(
        F.when(fallback, F.lit("fallback")).otherwise(F.lit("midnight")).alias("cause")
    ).agg(F.sum("n").cast("long").alias("tickets"))


def color_text_review(tickets: DataFrame) -> DataFrame:
    """Each raw colour text with its code, ticket count and share of all tickets."""
    per = tickets.groupBy("vehicle_color").agg(F.count(F.lit(1)).alias("tickets"))
    total = per.agg(F.sum("tickets").alias("__total"))
    return per.crossJoin(F.broadcast(total)).select(
        "vehicle_color", cleanse.color_code("vehicle_color").alias("color_code"),
        F.col("tickets").cast("long"), (F.col("tickets") / F.col("__total")).alias("share"),
    )


def body_style_domain(staged: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Distinct body styles of tickets and lookup, with where each occurs."""
    t = staged.select(F.col("vehicle_body_type").alias("body_style"),
                      F.lit(True).alias("in_tickets"), F.lit(False).alias("in_lookup"))
    v = vehicles.select(F.col("body_type").alias("body_style"),
                        F.lit(False).alias("in_tickets"), F.lit(True).alias("in_lookup"))
    return t.unionByName(v).where(F.col("body_style").isNotNull()).groupBy("body_style").agg(
        F.max("in_tickets").alias("in_tickets"), F.max("in_lookup").alias("in_lookup")
    )


def body_style_variants(staged: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Ticket body styles missing from the lookup, their tickets and the dimension rows they add."""
    per = staged.where(F.col("vehicle_body_type").isNotNull()).groupBy(
        F.col("vehicle_body_type").alias("body_style")
    ).agg(F.count(F.lit(1)).alias("tickets"))
    known = vehicles.select(F.col("body_type").alias("body_style")).where(
        F.col("body_style").isNotNull()
    )
    makes = star.vehicle_makes(vehicles).agg(F.count(F.lit(1)).alias("__makes"))
    missing = per.join(known, "body_style", "left_anti")
    return missing.crossJoin(F.broadcast(makes)).select(
        "body_style", F.col("tickets").cast("long"),
        (F.col("__makes") * len(cleanse.COLOR_CODES)).cast("long").alias("dim_rows"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement states what the job of the same name returns, over views named
# after the source tables; tests compare the Spark job with it.

COLOR_CASE_SQL = """CASE
      WHEN regexp_matches(upper({c}), '^B[A-Z]*K') THEN 'BK'
      WHEN regexp_matches(upper({c}), '^W[A-Z]*H') THEN 'WH'
      WHEN regexp_matches(upper({c}), '^G[A-Z]*Y') THEN 'GY'
      WHEN regexp_matches(upper({c}), '^B[A-Z]*L') THEN 'BL'
      WHEN regexp_matches(upper({c}), '^B[A-Z]*R') THEN 'BR'
      WHEN regexp_matches(upper({c}), '^G[A-Z]*L') THEN 'GL'
      WHEN regexp_matches(upper({c}), '^M[A-Z]*R') THEN 'MR'
      WHEN regexp_matches(upper({c}), '^O[A-Z]*R') THEN 'OR'
      WHEN regexp_matches(upper({c}), '^P[A-Z]*K') THEN 'PK'
      WHEN regexp_matches(upper({c}), '^P[A-Z]*R') THEN 'PR'
      WHEN regexp_matches(upper({c}), '^R[A-Z]*D') THEN 'RD'
      WHEN regexp_matches(upper({c}), '^T[A-Z]*N') THEN 'TN'
      WHEN regexp_matches(upper({c}), '^Y[A-Z]*W') THEN 'YW'
      ELSE 'OTH' END"""

STANDARDIZE_COLOR_SQL = f"""
SELECT summons_number, vehicle_color, {COLOR_CASE_SQL.format(c="vehicle_color")} AS color_code
FROM tickets
"""

PARTITION_COLUMNS_SQL = """
SELECT summons_number, issue_date,
       CAST(year(TRY_CAST(issue_date AS TIMESTAMP)) AS INTEGER) AS year_number,
       CAST(month(TRY_CAST(issue_date AS TIMESTAMP)) AS INTEGER) AS month_number
FROM tickets
"""

ISSUE_DATE_KEY_SQL = """
SELECT summons_number,
       CAST(strftime(TRY_CAST(issue_date AS TIMESTAMP), '%Y%m%d') AS INTEGER) AS issue_date_key
FROM tickets
"""

RECODE_SENTINELS_SQL = """
SELECT summons_number,
       replace(registration_state, '99', 'UK') AS registration_state_key,
       replace(plate_type, '999', 'UNK') AS plate_type,
       replace(coalesce(vehicle_make, 'NaN'), 'NaN', '') AS vehicle_make
FROM tickets
"""

LOOKUP_WITH_DEFAULT_SQL = """
SELECT t.summons_number, t.violation_code,
       coalesce(CAST(v.violation_code AS INTEGER), 0) AS violation_key,
       v.violation_description
FROM tickets t LEFT JOIN violation_codes v ON t.violation_code = v.violation_code
"""

COLOR_TEXT_REVIEW_SQL = f"""
WITH per AS (SELECT vehicle_color, count(*) AS tickets FROM tickets GROUP BY vehicle_color)
SELECT vehicle_color, {COLOR_CASE_SQL.format(c="vehicle_color")} AS color_code,
       CAST(tickets AS BIGINT) AS tickets,
       CAST(tickets AS DOUBLE) / (SELECT count(*) FROM tickets) AS share
FROM per
"""

BODY_STYLE_DOMAIN_SQL = """
WITH t AS (SELECT DISTINCT coalesce(vehicle_body_type, 'NaN') AS body_style FROM tickets),
     v AS (SELECT DISTINCT body_type AS body_style FROM vehicle_makes WHERE body_type IS NOT NULL)
SELECT body_style,
       body_style IN (SELECT body_style FROM t) AS in_tickets,
       body_style IN (SELECT body_style FROM v) AS in_lookup
FROM (SELECT body_style FROM t UNION SELECT body_style FROM v)
"""

BODY_STYLE_VARIANTS_SQL = """
SELECT coalesce(vehicle_body_type, 'NaN') AS body_style, CAST(count(*) AS BIGINT) AS tickets,
       CAST((SELECT count(DISTINCT coalesce(make, '')) FROM vehicle_makes
             WHERE record_type = 'VEH') * 14 AS BIGINT) AS dim_rows
FROM tickets
WHERE coalesce(vehicle_body_type, 'NaN') NOT IN
      (SELECT body_type FROM vehicle_makes WHERE body_type IS NOT NULL)
GROUP BY 1
"""
