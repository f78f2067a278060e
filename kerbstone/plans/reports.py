"""Reports over the star: tickets and fines by place, time, vehicle and agency.

Every report takes the star as a dict of DataFrames (as built by
``star.build_star`` or read back from a loaded warehouse). Aggregations run on
the fact first and join the small dimensions afterwards, so the large side is
reduced by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.operators import relational as rel
from kerbstone.plans import star as star_plans

Star = dict[str, DataFrame]


def _fines_sum() -> F.Column:
    return F.coalesce(F.sum("fine_amount"), F.lit(0)).cast("long")


def _share(num: str, total_col: str = "__total") -> F.Column:
    return (F.col(num) / F.col(total_col)).cast("double")


def with_share(df: DataFrame, measure: str, name: str = "share") -> DataFrame:
    """Add measure / sum(measure) over all rows of an aggregate (a small table)."""
    total = df.agg(F.sum(measure).alias("__total"))
    return df.crossJoin(F.broadcast(total)).withColumn(name, _share(measure)).drop("__total")


def revenue_by_borough(star: Star) -> DataFrame:
    """Tickets, total fines and revenue share per borough, Unknown included."""
    per_key = star["fact_parkingviolation"].groupBy("borough_key").agg(
        F.count(F.lit(1)).alias("tickets"), _fines_sum().alias("total_fines")
    )
    named = per_key.join(F.broadcast(star["dim_borough"]), "borough_key").groupBy(
        "borough_name"
    ).agg(F.sum("tickets").cast("long").alias("tickets"),
          F.sum("total_fines").cast("long").alias("total_fines"))
    return with_share(named, "total_fines")


def agency_revenue_share(star: Star) -> DataFrame:
    """Tickets, fines and share per issuing agency of the fact, unlisted agencies included."""
    per_key = star["fact_parkingviolation"].groupBy("issuing_agency_key").agg(
        F.count(F.lit(1)).alias("tickets"), _fines_sum().alias("total_fines")
    )
    names = star["dim_issuingagency"].groupBy("issuing_agency_key").agg(
        F.first("agency_name").alias("agency_name")
    )
    out = per_key.join(F.broadcast(names), "issuing_agency_key", "left")
    return with_share(out, "total_fines").select(
        "issuing_agency_key", "agency_name", "tickets", "total_fines", "share"
    )


def _borough_named(star: Star, per_key: DataFrame) -> DataFrame:
    return per_key.join(F.broadcast(star["dim_borough"]), "borough_key")


def cross_precinct_issuance(star: Star) -> DataFrame:
    """Share of tickets written by an officer of another precinct, per borough."""
    f = star["fact_parkingviolation"]
    known = (F.col("violation_precinct_key") != 0) & (F.col("issuer_precinct_key") != 0)
    cross = known & (F.col("violation_precinct_key") != F.col("issuer_precinct_key"))
    per_key = f.groupBy("borough_key").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(F.when(known, 1)).alias("known"),
        F.count(F.when(cross, 1)).alias("cross_issued"),
    )
    out = _borough_named(star, per_key).groupBy("borough_name").agg(
        F.sum("tickets").cast("long").alias("tickets"),
        F.sum("known").cast("long").alias("known"),
        F.sum("cross_issued").cast("long").alias("cross_issued"),
    )
    return out.withColumn(
        "share", F.when(F.col("known") > 0, F.col("cross_issued") / F.col("known")).cast("double")
    )


def expired_registration_tickets(star: Star) -> DataFrame:
    """Tickets per borough whose vehicle registration expired before the issue date."""
    f = star["fact_parkingviolation"]
    dates = star["dim_date"].select("date_key", "calendar_date")
    exp = dates.select(F.col("date_key").alias("vehicle_expiration_date_key"),
                       F.col("calendar_date").alias("__exp"))
    iss = dates.select(F.col("date_key").alias("issue_date_key"),
                       F.col("calendar_date").alias("__iss"))
    j = (f.join(F.broadcast(exp), "vehicle_expiration_date_key", "left")
         .join(F.broadcast(iss), "issue_date_key", "left"))
    expired = (F.col("__exp").isNotNull() & (F.col("vehicle_expiration_date_key") != 19000101)
               & (F.col("__exp") < F.col("__iss")))
    per_key = j.groupBy("borough_key").agg(
        F.count(F.lit(1)).alias("tickets"), F.count(F.when(expired, 1)).alias("expired")
    )
    out = _borough_named(star, per_key).groupBy("borough_name").agg(
        F.sum("tickets").cast("long").alias("tickets"),
        F.sum("expired").cast("long").alias("expired"),
    )
    return out.withColumn("share", (F.col("expired") / F.col("tickets")).cast("double"))


def top_violations_per_borough(star: Star, places: int = 3) -> DataFrame:
    """The most frequent violations of every borough, with their revenue."""
    per = star["fact_parkingviolation"].groupBy("borough_key", "violation_key").agg(
        F.count(F.lit(1)).alias("tickets"), _fines_sum().alias("total_fines")
    )
    w = Window.partitionBy("borough_key").orderBy(F.desc("tickets"), F.asc("violation_key"))
    top = per.withColumn("place", F.row_number().over(w)).where(F.col("place") <= places)
    desc = star["dim_violation"].groupBy("violation_key").agg(
        F.first("violation_description").alias("violation_description")
    )
    return (
        _borough_named(star, top)
        .join(F.broadcast(desc), "violation_key", "left")
        .select("borough_name", F.col("place").cast("int"), "violation_key",
                "violation_description", F.col("tickets").cast("long"), "total_fines")
    )


def _month_of(star: Star, key: str = "issue_date_key") -> DataFrame:
    return star["dim_date"].select(
        F.col("date_key").alias(key), "year_number", "month_number", "day_of_the_week"
    )


def out_of_state_share(star: Star) -> DataFrame:
    """Share of tickets on plates from outside the home state, per issue month."""
    state = F.col("registration_state_key")
    out_of_state = state.isNotNull() & (state != "NY") & (state != "UK")
    per_key = star["fact_parkingviolation"].groupBy("issue_date_key").agg(
        F.count(F.lit(1)).alias("tickets"), F.count(F.when(out_of_state, 1)).alias("out_of_state")
    )
    out = per_key.join(F.broadcast(_month_of(star)), "issue_date_key").groupBy(
        "year_number", "month_number"
    ).agg(F.sum("tickets").cast("long").alias("tickets"),
          F.sum("out_of_state").cast("long").alias("out_of_state"))
    return out.withColumn("share", (F.col("out_of_state") / F.col("tickets")).cast("double"))


def vehicle_age_at_ticket(star: Star) -> DataFrame:
    """Tickets and average fine by vehicle age at the time of the ticket."""
    f = star["fact_parkingviolation"].where(
        F.col("vehicle_year").isNotNull() & (F.col("vehicle_year") != 0)
    )
    per = f.groupBy("issue_date_key", "vehicle_year").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("fine_amount").alias("fines"),
        F.count("fine_amount").alias("fined"),
    )
    years = star["dim_date"].select(F.col("date_key").alias("issue_date_key"), "year_number")
    out = per.join(F.broadcast(years), "issue_date_key").withColumn(
        "age", (F.col("year_number") - F.col("vehicle_year")).cast("int")
    ).where(F.col("age").isNotNull()).groupBy("age").agg(
        F.sum("tickets").cast("long").alias("tickets"),
        F.sum("fines").alias("fines"), F.sum("fined").alias("fined"),
    )
    return out.select(
        "age", "tickets",
        F.when(F.col("fined") > 0, F.col("fines") / F.col("fined")).cast("double").alias("avg_fine"),
    )


def zone_fine_uplift(star: Star) -> DataFrame:
    """What the central-zone rate adds to revenue, per violation."""
    zone = star["dim_precinct"].where(F.col("is_below_96th")).select(
        F.col("precinct_key").alias("violation_precinct_key")
    ).distinct()
    per = (
        star["fact_parkingviolation"].join(F.broadcast(zone), "violation_precinct_key", "left_semi")
        .groupBy("violation_key")
        .agg(F.count(F.lit(1)).alias("zone_tickets"), _fines_sum().alias("zone_fines"))
    )
    rates = star["dim_violation"].select(
        "violation_key",
        (F.col("fine_amount_96th_st_below") - F.col("fine_amount_other")).alias("__diff"),
    )
    return per.join(F.broadcast(rates), "violation_key", "left").groupBy(
        "violation_key", "zone_tickets", "zone_fines"
    ).agg(F.sum("__diff").alias("__diff")).select(
        "violation_key", F.col("zone_tickets").cast("long"), "zone_fines",
        (F.col("zone_tickets") * F.coalesce(F.col("__diff"), F.lit(0))).cast("long")
        .alias("uplift"),
    )


def daily_revenue_rolling(star: Star, first_day: str = "2020-07-01",
                          last_day: str = "2021-06-30") -> DataFrame:
    """Daily tickets and fines over a span, with a trailing seven-day fine total.

    The window runs over one row per day (a bounded table) and, because days
    without tickets are absent, uses a range frame over the day number, so
    missing days count 0 and the six days before the span are included.
    """
    dates = star["dim_date"].select(F.col("date_key").alias("issue_date_key"), "calendar_date")
    daily = (
        star["fact_parkingviolation"].groupBy("issue_date_key")
        .agg(F.count(F.lit(1)).alias("tickets"), _fines_sum().alias("fines"))
        .join(F.broadcast(dates), "issue_date_key")
        .groupBy("calendar_date")
        .agg(F.sum("tickets").cast("long").alias("tickets"), F.sum("fines").cast("long").alias("fines"))
    )
    lo = F.to_date(F.lit(first_day))
    hi = F.to_date(F.lit(last_day))
    near = daily.where(F.col("calendar_date").between(F.date_sub(lo, 6), hi))
    day_no = F.datediff(F.col("calendar_date"), F.lit("1970-01-01"))
    w = Window.orderBy(day_no).rangeBetween(-6, 0)
    return (
        near.withColumn("fines_7d", F.sum("fines").over(w).cast("long"))
        .where(F.col("calendar_date").between(lo, hi))
        .select("calendar_date", "tickets", "fines", "fines_7d")
    )


def repeat_offender_plates(star: Star, top: int = 100) -> DataFrame:
    """The plates with the most tickets, with their total fines, ranked."""
    f = star["fact_parkingviolation"].where(
        F.col("plate_id").isNotNull() & (F.col("plate_id") != "BLANKPLATE")
    )
    per = f.groupBy("plate_id", "registration_state_key").agg(
        F.count(F.lit(1)).alias("tickets"), _fines_sum().alias("total_fines")
    )
    order = [F.desc("tickets"), F.desc("total_fines"), F.asc_nulls_first("plate_id"),
             F.asc_nulls_first("registration_state_key")]
    # A top-k: each partition keeps its best rows before the final merge.
    best = per.orderBy(*order).limit(top)
    return best.withColumn(
        "plate_rank", F.row_number().over(Window.orderBy(*order)).cast("int")
    ).select("plate_id", "registration_state_key", F.col("tickets").cast("long"),
             "total_fines", "plate_rank")


def tickets_by_hour(star: Star) -> DataFrame:
    """Tickets per hour of day; unreadable times sit at hour 0 as loaded."""
    per = star["fact_parkingviolation"].groupBy("time_key").agg(F.count(F.lit(1)).alias("n"))
    hours = star["dim_time"].select("time_key", F.col("military_time_hour_number").alias("hour"))
    return per.join(F.broadcast(hours), "time_key").groupBy("hour").agg(
        F.sum("n").cast("long").alias("tickets")
    )


def tickets_by_month(star: Star) -> DataFrame:
    """Tickets per month of the year of the issue date, all years pooled."""
    per = star["fact_parkingviolation"].groupBy("issue_date_key").agg(F.count(F.lit(1)).alias("n"))
    return per.join(F.broadcast(_month_of(star)), "issue_date_key").where(
        F.col("month_number").isNotNull()
    ).groupBy("month_number").agg(F.sum("n").cast("long").alias("tickets"))


def tickets_by_weekday_hour(star: Star) -> DataFrame:
    """Tickets per (day of week, hour of day): the grid behind a weekly heat map."""
    per = star["fact_parkingviolation"].groupBy("issue_date_key", "time_key").agg(
        F.count(F.lit(1)).alias("n")
    )
    hours = star["dim_time"].select("time_key", F.col("military_time_hour_number").alias("hour"))
    return (
        per.join(F.broadcast(_month_of(star)), "issue_date_key")
        .join(F.broadcast(hours), "time_key")
        .where(F.col("day_of_the_week").isNotNull())
        .groupBy("day_of_the_week", "hour").agg(F.sum("n").cast("long").alias("tickets"))
    )


def _by_vehicle(star: Star, attributes: list[str]) -> DataFrame:
    per = star["fact_parkingviolation"].groupBy("vehicle_key").agg(F.count(F.lit(1)).alias("n"))
    vehicle = star["dim_vehicle"].select("vehicle_key", *attributes)
    counted = per.join(vehicle, "vehicle_key").groupBy(*attributes).agg(
        F.sum("n").cast("long").alias("tickets")
    )
    return with_share(counted, "tickets")


def tickets_by_vehicle_color(star: Star) -> DataFrame:
    """Tickets and their share per standardized colour of the vehicle dimension."""
    return _by_vehicle(star, ["color_code", "color_description"])


def tickets_by_vehicle_make(star: Star) -> DataFrame:
    """Tickets and their share per vehicle make; key 0 counts as 'UNK'."""
    return _by_vehicle(star, ["make"])


def revenue_by_precinct_month(star: Star) -> DataFrame:
    """Tickets and fines per violation precinct and issue month."""
    per = star["fact_parkingviolation"].groupBy("violation_precinct_key", "issue_date_key").agg(
        F.count(F.lit(1)).alias("tickets"), _fines_sum().alias("total_fines")
    )
    return per.join(F.broadcast(_month_of(star)), "issue_date_key").groupBy(
        "violation_precinct_key", "year_number", "month_number"
    ).agg(F.sum("tickets").cast("long").alias("tickets"),
          F.sum("total_fines").cast("long").alias("total_fines"))


CUBE_COLUMNS = ["borough_key", "violation_key", "issuing_agency_key", "issue_month"]


def reporting_cube(star: Star) -> DataFrame:
    """Tickets, fines and distinct plates for every combination of four groupings.

    Tickets are first added up per plate and combination, and only these sums are
    repeated for the 16 groupings. ``grouped_by`` names the columns of a row's grouping;
    the others are NULL in it.
    """
    month = F.floor(F.col("issue_date_key") / 100).cast("int")
    per_plate = star["fact_parkingviolation"].withColumn("issue_month", month).groupBy(
        *CUBE_COLUMNS, "plate_id").agg(F.count(F.lit(1)).alias("n"), F.sum("fine_amount").alias("fines"))
    # The highest bit of grouping_id stands for the first column; it is set if the column is left out.
    used = [F.when(F.col("left_out").bitwiseAND(1 << i) == 0, F.lit(c))
            for i, c in zip(reversed(range(len(CUBE_COLUMNS))), CUBE_COLUMNS)]
    return per_plate.cube(*CUBE_COLUMNS).agg(
        F.grouping_id().alias("left_out"), F.sum("n").cast("long").alias("tickets"),
        F.coalesce(F.sum("fines"), F.lit(0)).cast("long").alias("total_fines"),
        F.count_distinct("plate_id").alias("plates")).select(
        F.concat_ws(",", *used).alias("grouped_by"), *CUBE_COLUMNS, "tickets", "total_fines", "plates")


UNKNOWN_MEMBERS = [
    ("borough_key", "0"), ("violation_key", "0"), ("vehicle_key", "0"),
    ("violation_precinct_key", "0"), ("issuer_precinct_key", "0"),
    ("registration_state_key", "UK"), ("plate_type", "UNK"),
    ("vehicle_expiration_date_key", "19000101"),
]


def unknown_member_share(star: Star) -> DataFrame:
    """Fact rows on each foreign key's unknown member, and their share of all rows."""
    f = star["fact_parkingviolation"]
    aggs = [F.count(F.lit(1)).alias("__total")] + [
        F.count(F.when(F.col(c).cast("string") == v, 1)).alias(c) for c, v in UNKNOWN_MEMBERS
    ]
    counts = f.agg(*aggs)
    stacked = counts.select("__total", F.explode(F.array(*[
        F.struct(F.lit(c).alias("fk_column"), F.lit(v).alias("unknown_value"),
                 F.col(c).cast("long").alias("rows"))
        for c, v in UNKNOWN_MEMBERS
    ])).alias("m")).select("m.*", "__total")
    return stacked.select(
        "fk_column", "unknown_value", "rows",
        F.when(F.col("__total") > 0, F.col("rows") / F.col("__total")).cast("double")
        .alias("share"),
    )


def compare_rejects(late: DataFrame, first: DataFrame) -> DataFrame:
    """Rejected rows per reason in two batches of staged tickets, and their share of each batch.

    A row counts under its first failing reason; an empty batch has NULL shares.
    """
    def per_reason(staged: DataFrame, name: str) -> DataFrame:
        return star_plans.fact_rejects(staged).groupBy("reason").agg(
            F.count(F.lit(1)).alias(f"{name}_rejected"))

    def rows(staged: DataFrame, name: str) -> DataFrame:
        return staged.agg(F.nullif(F.count(F.lit(1)), F.lit(0)).alias(f"__{name}"))

    both = per_reason(late, "late").join(per_reason(first, "first"), "reason", "full")
    totals = rows(late, "late").crossJoin(rows(first, "first"))
    out = both.fillna(0, ["late_rejected", "first_rejected"]).crossJoin(F.broadcast(totals))
    return out.select("reason", *[c for name in ("late", "first") for c in (
        F.col(f"{name}_rejected"), _share(f"{name}_rejected", f"__{name}").alias(f"{name}_share"))])


def tickets_per_capita(star: Star, states: DataFrame) -> DataFrame:
    """Tickets and tickets per 100,000 residents of every state with a postal code."""
    digits = F.replace("total_resident_population", F.lit(","), F.lit(""))
    listed = states.where("postal_code <> ''").select(
        "postal_code", F.col("geographic_area").alias("state_name"),
        F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("long")).alias("population"))
    counted = star["fact_parkingviolation"].groupBy(
        F.col("registration_state_key").alias("postal_code")).agg(F.count(F.lit(1)).alias("tickets"))
    return listed.join(counted, "postal_code", "left").select(
        "postal_code", "state_name", "population",
        F.coalesce("tickets", F.lit(0)).alias("tickets"),
        F.try_divide(F.coalesce("tickets", F.lit(0)) * 100000.0, "population")
        .alias("tickets_per_100k"))


def unmatched_codes(tickets: DataFrame, precincts: DataFrame, violations: DataFrame) -> DataFrame:
    """Ticket codes that no lookup has as exact text: field, code, tickets, same_number.

    ``same_number`` tells that a lookup code spells the same number, with other leading zeros.
    """
    lookups = {"violation_code": violations.select(F.col("violation_code").alias("code")),
               "violation_precinct": precincts.select(F.col("precinct_code").alias("code")),
               "issuer_precinct": precincts.select(F.col("precinct_code").alias("code"))}
    codes = None
    for field, known in lookups.items():
        part = known.select(F.lit(field).alias("field"), "code")
        codes = part if codes is None else codes.union(part)
    number = F.when(F.col("code").rlike(r"^[0-9]+\z"), F.regexp_replace("code", "^0+", ""))
    numbers = codes.select("field", number.alias("number")).distinct().withColumn("same", F.lit(True))
    counted = tickets.select(F.explode(F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(field).alias("code")) for field in lookups
    ])).alias("c")).groupBy("c.field", "c.code").agg(F.count(F.lit(1)).alias("tickets"))
    return rel.new_rows(counted, codes, ["field", "code"]).withColumn("number", number).join(
        numbers, ["field", "number"], "left").select(
        "field", "code", "tickets", F.coalesce("same", F.lit(False)).alias("same_number"))


def wide_tickets(star: Star) -> DataFrame:
    """Every fact row with the names of its dimensions' members instead of their keys.

    A key that its dimension lacks gives NULL. Where members share a key, the smallest text counts.
    """
    t = star["fact_parkingviolation"]
    names = [  # column, key in the fact, dimension, its key, its text
        ("state_name", "registration_state_key", "dim_registrationstate", None, "state_name"),
        ("violation_description", "violation_key", "dim_violation", None, "violation_description"),
        ("agency_name", "issuing_agency_key", "dim_issuingagency", None, "agency_name"),
        ("borough_name", "borough_key", "dim_borough", None, "borough_name"),
        ("violation_precinct", "violation_precinct_key", "dim_precinct", "precinct_key",
         "precinct_name"),
        ("issuer_precinct", "issuer_precinct_key", "dim_precinct", "precinct_key", "precinct_name"),
        ("issue_time", "time_key", "dim_time", None, "military_display_time"),
        ("issue_date", "issue_date_key", "dim_date", "date_key", "calendar_date"),
        ("expiration_date", "vehicle_expiration_date_key", "dim_date", "date_key", "calendar_date"),
    ]
    for column, fact_key, dimension, key, text in names:
        key = key or fact_key
        members = star[dimension].groupBy(key).agg(F.min(text).alias(text))
        t = rel.lookup(t, members, fact_key, key, {column: text})
    t = rel.lookup(t, star["dim_vehicle"], "vehicle_key", "vehicle_key", {
        "make": "make", "body_style": "body_style", "color": "color_description"})
    return t.select(
        "parking_violation_key", "plate_id", "plate_type", "state_name", "issue_date", "issue_time",
        "violation_description", "fine_amount", "agency_name", "borough_name", "violation_precinct",
        "issuer_precinct", "violation_address", "make", "body_style", "color", "vehicle_year",
        "expiration_date")
