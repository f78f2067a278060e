"""Cleansing rules for ticket fields, as native Spark column expressions.

Each function takes and returns ``Column`` objects so that Catalyst can fold
them into whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 14 vehicle colour codes and their descriptions, in the order the dimension lists them.
COLOR_CODES = [
    ("BK", "Black"), ("WH", "White"), ("GY", "Gray"), ("BL", "Blue"), ("BR", "Brown"),
    ("GL", "Gold"), ("MR", "Maroon"), ("OR", "Orange"), ("PK", "Pink"), ("PR", "Purple"),
    ("RD", "Red"), ("TN", "Tan"), ("YW", "Yellow"), ("OTH", "Other/Unknown"),
]
UNKNOWN_COLOR = "OTH"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_nan(c: Column | str) -> Column:
    """An absent field arrives as the text 'NaN'."""
    return F.coalesce(_col(c), F.lit("NaN"))


def color_code(c: Column | str) -> Column:
    """Map free colour text to a two-letter code, first matching code winning.

    The text is upper-cased but not trimmed. A code ``XY`` matches text that starts
    with ``X``, then any ASCII letters, then ``Y``. Codes are tried in the order of
    ``COLOR_CODES``; no match, NULL or empty text gives ``OTH``.

    One pattern tries all codes, and the groups of the code that matches spell it. Next to the
    other columns of a ticket this takes far less time than a branch per code.
    """
    codes = [code for code, _ in COLOR_CODES if code != UNKNOWN_COLOR]
    pattern = "|".join(f"({code[0]})[A-Z]*({code[1]})" for code in codes)
    groups = "".join(f"${i}" for i in range(1, 2 * len(codes) + 1))
    found = F.regexp_replace(F.upper(_col(c)), f"(?s)^(?:{pattern}|).*", groups)
    return F.coalesce(F.nullif(found, F.lit("")), F.lit(UNKNOWN_COLOR))


def with_clock(
    df: DataFrame, source: str, key: str = "time_key", rejected: str | None = None,
    absent_as_nan: bool = False,
) -> DataFrame:
    """Add the minute of day (0 to 1439) of clock text such as ``0736A`` or ``1745``.

    The last character decides the reading: ``P`` and ``A`` mark a 12-hour clock,
    a digit marks 24-hour text taken as is, and anything else (lower-case
    suffixes, ``NaN``, empty text) falls back to midnight. For 12-hour text,
    blanks, dots and letters other than capital A and P become ``0`` and the
    suffix is dropped. The hour is the first two characters and the minute the
    last two. Text whose hour or minute cannot be read, or lies out of range, is
    rejected: ``key`` is NULL and ``rejected`` (if named) true. NULL text gives a
    NULL key and is not rejected, unless ``absent_as_nan`` reads it as 'NaN'.

    Each intermediate value is its own projection step, and each refers to the
    previous one only a few times, so the expression stays small even where the
    optimizer inlines the steps into a filter.
    """
    raw = F.col(source)
    if absent_as_nan:
        raw = text_or_nan(raw)
    raw_col = F.col("__clk_raw")
    last = F.right(raw_col, F.lit(1))
    # The number before the suffix, with blanks, dots and stray letters read as 0.
    number = F.regexp_replace(
        F.left(raw_col, F.length(raw_col) - 1), r"[a-zB-OQ-Z\s.]", "0"
    ).try_cast("int")
    hhmm = (
        F.when(raw_col.isNull(), F.lit(None).cast("string"))
        .when(last == "P", (number % 1200 + 1200).cast("string"))
        .when(last == "A", F.lpad((number % 1200).cast("string"), 4, "0"))
        .when(last.rlike("^[0-9]$"), raw_col)
        .otherwise(F.lit("0000"))
    )
    # Hour digits then minute digits; valid only as 00-23 followed by 00-59.
    hm = F.concat(F.left(F.col("__clk_hhmm"), F.lit(2)), F.right(F.col("__clk_hhmm"), F.lit(2)))
    valid = F.col("__clk_hm").rlike("^([01][0-9]|2[0-3])[0-5][0-9]$")
    minutes = (F.substring(F.col("__clk_hm"), 1, 2).cast("int") * 60
               + F.substring(F.col("__clk_hm"), 3, 2).cast("int"))
    steps = (
        df.withColumn("__clk_raw", raw)
        .withColumn("__clk_hhmm", hhmm)
        .withColumn("__clk_hm", hm)
        .withColumn(key, F.when(valid, minutes).cast("int"))
    )
    if rejected:
        steps = steps.withColumn(rejected, raw_col.isNotNull() & F.col(key).isNull())
    return steps.drop("__clk_raw", "__clk_hhmm", "__clk_hm")


def with_expiry(
    df: DataFrame, source: str, key: str = "expiry_key", rejected: str | None = None,
) -> DataFrame:
    """Add the integer ``yyyyMMdd`` key of float-formatted expiry text such as ``20210228.0``.

    In order: ``0E-8`` becomes ``88880088.0``; the last two characters are
    dropped whatever they are (so text without ``.0`` loses its day digits);
    ``88880088`` becomes ``19000101``; the rest is read as an integer. The key is
    not checked against the calendar. Text that is no integer is rejected; NULL
    text gives a NULL key and is not rejected.
    """
    out = df.withColumns({
        "__exp_1": F.replace(F.col(source), F.lit("0E-8"), F.lit("88880088.0")),
    }).withColumns({
        key: F.replace(
            F.left(F.col("__exp_1"), F.length(F.col("__exp_1")) - 2),
            F.lit("88880088"), F.lit("19000101"),
        ).try_cast("int"),
    }).drop("__exp_1")
    if rejected:
        out = out.withColumn(rejected, F.col(source).isNotNull() & F.col(key).isNull())
    return out


def key_to_date(key: Column) -> Column:
    """Calendar date spelled by an integer ``yyyyMMdd`` key; NULL when it is no real date."""
    text = key.cast("string")
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def issue_timestamp(c: Column | str) -> Column:
    """Issue date text ``yyyy-MM-ddTHH:mm:ss.SSS`` as a timestamp without zone."""
    return _col(c).try_cast("timestamp_ntz")


def date_key(c: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of the calendar day of issue date text."""
    return F.date_format(issue_timestamp(c), "yyyyMMdd").cast("int")


def partition_columns(c: Column | str) -> dict[str, Column]:
    """Year and month of the issue date, as used for landing-zone folders."""
    ts = issue_timestamp(c)
    return {"year_number": F.year(ts), "month_number": F.month(ts)}


def recode(c: Column | str, sentinel: str, replacement: str) -> Column:
    """Replace every occurrence of a sentinel substring, left to right."""
    return F.replace(_col(c), F.lit(sentinel), F.lit(replacement))


def address(house: Column | str, street: Column | str) -> Column:
    """House number and a blank, when present, then the street; no street gives NULL."""
    house_part = F.coalesce(F.concat(F.nullif(_col(house), F.lit("NaN")), F.lit(" ")), F.lit(""))
    return F.concat(house_part, F.nullif(_col(street), F.lit("NaN")))


def fine_by_zone(flag: Column, zone_fine: Column, other_fine: Column) -> Column:
    """Central-zone fine when the violation precinct's flag is '1', else the other fine.

    An unmatched violation code gives 0 outside the zone but NULL inside it,
    because only the outside branch has a default.
    """
    return (
        F.when(flag == "1", zone_fine.cast("int"))
        .otherwise(F.coalesce(other_fine.cast("int"), F.lit(0)))
    )
