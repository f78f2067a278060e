"""Declared schemas of the ticket source, the landing zone, staging and the star.

Every schema is fixed and declared by hand; nothing is inferred. Ticket fields
other than the key stay text until they enter a dimension or the fact.
"""

from pyspark.sql import types as T

# The 40 fields of a ticket record, in declared order; all but the key are text.
TICKET_FIELDS = [
    "summons_number", "plate_id", "registration_state", "plate_type", "issue_date",
    "violation_code", "vehicle_body_type", "vehicle_make", "issuing_agency",
    "street_code1", "street_code2", "street_code3", "vehicle_expiration_date",
    "violation_location", "violation_precinct", "issuer_precinct", "issuer_code",
    "issuer_command", "issuer_squad", "violation_time", "violation_county",
    "violation_in_front_of_or_opposite", "house_number", "street_name",
    "date_first_observed", "law_section", "sub_division", "days_parking_in_effect",
    "from_hours_in_effect", "to_hours_in_effect", "vehicle_color",
    "unregistered_vehicle", "vehicle_year", "meter_number", "feet_from_curb",
    "intersecting_street", "time_first_observed", "violation_legal_code",
    "violation_description", "violation_post_code",
]
TICKET_KEY = "summons_number"

# Fields that an absent value fills with the text 'NaN' when a record is conformed.
NAN_FILLED_FIELDS = ["violation_time", "vehicle_body_type", "vehicle_make"]

TICKET_SCHEMA = T.StructType(
    [T.StructField(TICKET_KEY, T.LongType())]
    + [T.StructField(f, T.StringType()) for f in TICKET_FIELDS[1:]]
)

# Landed tickets add the standardized colour and the two partition columns.
PARTITION_COLUMNS = ["year_number", "month_number"]
LANDED_EXTRA = [
    T.StructField("vehicle_color_standardized", T.StringType()),
    T.StructField("year_number", T.IntegerType()),
    T.StructField("month_number", T.IntegerType()),
]
LANDED_SCHEMA = T.StructType(list(TICKET_SCHEMA.fields) + LANDED_EXTRA)

# Staged tickets are the landed ones without violation_post_code.
STAGED_SCHEMA = T.StructType(
    [f for f in LANDED_SCHEMA.fields if f.name != "violation_post_code"]
)


def all_strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# Lookups as delivered: every column is text, read by position.
LOOKUP_SCHEMAS = {
    "agencies": all_strings("agency_code", "agency_name"),
    "precincts": all_strings(
        "precinct_code", "borough", "precinct_name", "address", "flag_below_96th"
    ),
    "registration_states": all_strings(
        "geographic_area", "postal_code", "total_resident_population"
    ),
    "vehicle_makes": all_strings("record_type", "make", "body_type", "registration_class"),
    "violation_codes": all_strings(
        "violation_code", "violation_description", "fine_amount_96th_st_below",
        "fine_amount_other",
    ),
}

# Names of the staging tables each lookup is loaded into.
LOOKUP_STAGING_TABLES = {
    "agencies": "stage_issuingagency",
    "precincts": "stage_precinct",
    "registration_states": "stage_registrationstate",
    "vehicle_makes": "stage_vehicle",
    "violation_codes": "stage_violation",
}

DIM_SCHEMAS = {
    "dim_borough": T.StructType([
        T.StructField("borough_key", T.IntegerType()),
        T.StructField("borough_name", T.StringType()),
    ]),
    "dim_date": T.StructType([
        T.StructField("date_key", T.IntegerType()),
        T.StructField("calendar_date", T.DateType()),
        T.StructField("year_number", T.IntegerType()),
        T.StructField("month_number", T.IntegerType()),
        T.StructField("day_number", T.IntegerType()),
        T.StructField("quarter_number", T.IntegerType()),
        T.StructField("day_of_the_week", T.StringType()),
        T.StructField("is_weekday", T.BooleanType()),
    ]),
    "dim_issuingagency": all_strings("issuing_agency_key", "agency_name"),
    "dim_precinct": T.StructType([
        T.StructField("precinct_key", T.IntegerType()),
        T.StructField("precinct_name", T.StringType()),
        T.StructField("precinct_address", T.StringType()),
        T.StructField("is_below_96th", T.BooleanType()),
    ]),
    "dim_registrationstate": all_strings("registration_state_key", "state_name", "postal_code"),
    "dim_time": T.StructType([
        T.StructField("time_key", T.IntegerType()),
        T.StructField("time_timestamp", T.TimestampNTZType()),
        T.StructField("hour_number", T.IntegerType()),
        T.StructField("minute_number", T.IntegerType()),
        T.StructField("am_pm", T.StringType()),
        T.StructField("military_display_time", T.StringType()),
        T.StructField("military_time_hour_number", T.IntegerType()),
    ]),
    "dim_vehicle": T.StructType([
        T.StructField("vehicle_key", T.IntegerType()),
        T.StructField("vehicle_code", T.StringType()),
        T.StructField("make", T.StringType()),
        T.StructField("body_style", T.StringType()),
        T.StructField("color_code", T.StringType()),
        T.StructField("color_description", T.StringType()),
    ]),
    "dim_violation": T.StructType([
        T.StructField("violation_key", T.IntegerType()),
        T.StructField("violation_description", T.StringType()),
        T.StructField("fine_amount_96th_st_below", T.IntegerType()),
        T.StructField("fine_amount_other", T.IntegerType()),
    ]),
}

FACT_SCHEMA = T.StructType([
    T.StructField("parking_violation_key", T.LongType()),
    T.StructField("summons_number", T.LongType()),
    T.StructField("plate_id", T.StringType()),
    T.StructField("registration_state_key", T.StringType()),
    T.StructField("plate_type", T.StringType()),
    T.StructField("fine_amount", T.IntegerType()),
    T.StructField("issue_date_key", T.IntegerType()),
    T.StructField("violation_key", T.IntegerType()),
    T.StructField("vehicle_key", T.IntegerType()),
    T.StructField("issuing_agency_key", T.StringType()),
    T.StructField("vehicle_expiration_date_key", T.IntegerType()),
    T.StructField("violation_precinct_key", T.IntegerType()),
    T.StructField("issuer_precinct_key", T.IntegerType()),
    T.StructField("borough_key", T.IntegerType()),
    T.StructField("time_key", T.IntegerType()),
    T.StructField("violation_address", T.StringType()),
    T.StructField("vehicle_year", T.IntegerType()),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

REJECT_SCHEMA = T.StructType([
    T.StructField("summons_number", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Key column of each star table, and the sort key its files are written in.
STAR_KEYS = {
    "dim_borough": ["borough_key"],
    "dim_date": ["date_key"],
    "dim_issuingagency": ["issuing_agency_key"],
    "dim_precinct": ["precinct_key"],
    "dim_registrationstate": ["registration_state_key"],
    "dim_time": ["time_key"],
    "dim_vehicle": ["make", "body_style", "color_code"],
    "dim_violation": ["violation_key"],
    "fact_parkingviolation": ["parking_violation_key"],
}
STAR_TABLES = list(STAR_KEYS)

# Every table of a run as it is created: six for staging, the dimensions and the fact.
# Lookups are staged by position, under the headings of their files.
RUN_TABLES = {
    "stage_parking_violations": STAGED_SCHEMA,
    "stage_issuingagency": all_strings("AgencyCode", "Name"),
    "stage_precinct": all_strings("PrecinctCode", "Borough", "Name", "Address", "FlagBelow96th"),
    "stage_registrationstate": all_strings(
        "Geographic Area", "Postal Code", "Total Resident Population"),
    "stage_vehicle": all_strings("Record Type", "Make", "Body Type", "Registration Class"),
    "stage_violation": all_strings(
        "VIOLATION CODE", "VIOLATION DESCRIPTION", "FineAmount96thStBelow", "FineAmountOther"),
    **DIM_SCHEMAS,
    "fact_parkingviolation": FACT_SCHEMA,
}
