"""Cleansing rules against hand-worked vectors."""

import pytest
from pyspark.sql import functions as F

from kerbstone.functions import cleanse

COLOR = {
    "BLACK": "BK", "blk": "BK", "BRICK": "BK", "WHITE": "WH", "GREY": "GY", "GRAY": "GY",
    "BLUE": "BL", "BL/BK": "BL", "BROWN": "BR", "BURGUNDY": "BR", "GOLD": "GL",
    "MAROON": "MR", "ORANGE": "OR", "OTHER": "OR", "PINK": "PK", "PURPLE": "PR",
    "PEARL": "PR", "RED": "RD", "TAN": "TN", "YELLOW": "YW", "GREEN": "OTH", "SILVER": "OTH",
    "WT": "OTH", "DK BLUE": "OTH", " RED": "OTH", "NaN": "OTH", "": "OTH", None: "OTH",
}

CLOCK = {
    "0736A": 456, "736A": 456, "1200A": 0, "1200P": 720, "1159P": 1439, "0030P": 750,
    "1330A": 90, "2530P": 810, "08.5A": 485, "0 15P": 735, "1745": 1065, "130": 810,
    "0736p": 0, "NaN": 0, "": 0, None: None,
    "0775A": None, "12+4A": None, "730": None, "P": None,
}
CLOCK_REJECTED = {"0775A", "12+4A", "730", "P"}

EXPIRY = {
    "20210228.0": (20210228, "2021-02-28"), "0E-8": (19000101, "1900-01-01"),
    "88880088.0": (19000101, "1900-01-01"), "20210231.0": (20210231, None),
    "88888888.0": (88888888, None), "20210228": (202102, None), "0.0": (0, None),
    "NaN": (None, None), None: (None, None),
}


def test_color_codes(spark):
    df = spark.createDataFrame([(k,) for k in COLOR], "c string")
    got = {r[0]: r[1] for r in df.select("c", cleanse.color_code("c")).collect()}
    assert got == COLOR


def test_color_ignores_case(spark):
    df = spark.createDataFrame([(k,) for k in COLOR if k], "c string")
    pairs = df.select(cleanse.color_code("c"), cleanse.color_code(F.lower("c"))).collect()
    assert all(a == b for a, b in pairs)


def test_clock_vectors(spark):
    df = spark.createDataFrame([(k,) for k in CLOCK], "t string")
    out = cleanse.with_clock(df, "t", "key", "rejected").collect()
    assert {r["t"]: r["key"] for r in out} == CLOCK
    assert {r["t"] for r in out if r["rejected"]} == CLOCK_REJECTED


def test_clock_reads_absent_as_nan(spark):
    df = spark.createDataFrame([(None,)], "t string")
    row = cleanse.with_clock(df, "t", "key", "rejected", absent_as_nan=True).first()
    assert (row["key"], row["rejected"]) == (0, False)


def test_expiry_vectors(spark):
    df = spark.createDataFrame([(k,) for k in EXPIRY], "e string")
    out = cleanse.with_expiry(df, "e", "key", "rejected").select(
        "e", "key", cleanse.key_to_date(F.col("key")).cast("string").alias("d"), "rejected"
    ).collect()
    assert {r["e"]: (r["key"], r["d"]) for r in out} == EXPIRY
    assert {r["e"] for r in out if r["rejected"]} == {"NaN"}


@pytest.mark.parametrize("house,street,expected", [
    ("129", "W 81ST", "129 W 81ST"), ("NaN", "MAIN ST", "MAIN ST"), ("5", "NaN", None),
    (None, "ELM", "ELM"), ("7", None, None),
])
def test_address(spark, house, street, expected):
    df = spark.createDataFrame([(house, street)], "h string, s string")
    assert df.select(cleanse.address("h", "s")).first()[0] == expected


def test_recode_is_substring_replace(spark):
    df = spark.createDataFrame([("9999",), ("NAN",), ("99",)], "s string")
    got = [r[0] for r in df.select(cleanse.recode("s", "99", "UK")).collect()]
    assert got == ["UKUK", "NAN", "UK"]


def test_cleansing_plan_has_no_python_udf(spark):
    df = spark.createDataFrame([("0736A", "BLACK", "20210228.0")], "t string, c string, e string")
    out = cleanse.with_expiry(cleanse.with_clock(df, "t", "k"), "e", "x").withColumn(
        "cc", cleanse.color_code("c"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
