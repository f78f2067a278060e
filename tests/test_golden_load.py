"""A whole load of five hand-made tickets with hand-derived results."""

import uuid

import pytest

from kerbstone import session
from kerbstone.sources import lookups as lookups_csv

# Made-up lookups and tickets, small enough to derive every result by hand.
PRECINCTS = [("1", "Manhattan", "1st Precinct", "1 A St", "1"),
             ("34", "Manhattan", "34th Precinct", "2 B St", "0"),
             ("60", "Brooklyn", "60th Precinct", "3 C St", "0"),
             ("110", "Queens", "110th Precinct", "4 D St", "0")]
VIOLATIONS = [("34", "Expired meter", "65", "35"), ("40", "Hydrant", "115", "115")]
STATES = [("New York", "NY", "100"), ("Georgia", "GA", "50"), ("Northeast", None, "500")]
AGENCIES = [("P", "Police Department"), ("T", "Traffic")]
VEHICLES = [("VEH", "TOYOT", "4DSD", "PAS"), ("VEH", "FORD", "SUBN", "PAS"),
            ("BOAT", "YAMAH", "BOAT", "BOT")]

COLUMNS = ["summons_number", "registration_state", "plate_type", "issue_date",
           "violation_code", "vehicle_make", "vehicle_body_type", "vehicle_color",
           "issuing_agency", "vehicle_expiration_date", "violation_precinct", "issuer_precinct",
           "violation_time", "house_number", "street_name", "vehicle_year"]
TICKETS = [
    (1, "NY", "PAS", "2020-08-31", "34", "TOYOT", "4DSD", "BLACK", "P", "20210228.0", "1", "1",
     "0736A", "129", "W 81ST", "2014"),
    (2, "99", "999", "2020-08-31", "34", "FORD", "SUBN", "GREY", "T", "0E-8", "60", "999",
     "1159P", "NaN", "MAIN ST", "0"),
    (3, "GA", "PAS", "2020-11-08", "77", "NaN", "VAN", "GREEN", "T", "88880088.0", "1", "34",
     "1200A", "5", "NaN", "2020"),
    (4, "NY", "COM", "2020-11-09", "77", "FORD", "VAN", "WHITE", "X", "20210228.0", "999", "110",
     "1745", "7", "ELM ST", "2018"),
    (5, "NY", "PAS", "2020-11-09", "40", "FORD", "SUBN", "RED", "P", "0E-8", "110", "110",
     None, "9", "OAK ST", "2019"),
]

# parking_violation_key: (state, plate type, fine, issue key, violation, vehicle, agency,
#   expiry key, violation precinct, issuer precinct, borough, time, address, year)
EXPECTED_FACT = {
    1: ("NY", "PAS", 65, 20200831, 34, 57, "P", 20210228, 1, 1, 1, 456, "129 W 81ST", 2014),
    2: ("UK", "UNK", 35, 20200831, 34, 33, "T", 19000101, 60, 0, 2, 1439, "MAIN ST", 0),
    3: ("GA", "PAS", None, 20201108, 0, 0, "T", 19000101, 1, 34, 1, 0, None, 2020),
    4: ("NY", "COM", 0, 20201109, 0, 55, "X", 20210228, 0, 110, 0, 1065, "7 ELM ST", 2018),
    # An absent time is landed as 'NaN', which reads as midnight.
    5: ("NY", "PAS", 115, 20201109, 40, 39, "P", 19000101, 110, 110, 3, 0, "9 OAK ST", 2019),
}
EXPECTED_ROWS = {"dim_borough": 4, "dim_date": 5, "dim_time": 4, "dim_issuingagency": 2,
                 "dim_precinct": 5, "dim_registrationstate": 3, "dim_violation": 3,
                 "dim_vehicle": 113, "fact_parkingviolation": 5}


def test_lookup_csv_with_standard_quoting(spark):
    """Doubled quotes, commas and line breaks inside fields, in a file written by hand."""
    path = f"{session.checkpoint_root(spark)}/quoted-{uuid.uuid4().hex}"
    text = 'agency_code,agency_name\nA,"The ""A"" Team, Inc"\nB,"two\nlines"\n'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    got = lookups_csv.read_csv_stage(spark, path, "agencies").collect()
    assert [tuple(r) for r in got if r[0]] == [("A", 'The "A" Team, Inc'), ("B", "two\nlines")]
