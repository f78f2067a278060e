"""Conforming received ticket records and enriching them for the landing zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone import schemas
from kerbstone.functions import cleanse


def conform(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform received records to the 40 declared ticket fields, in order.

    The key becomes a ``bigint`` (a number given as text counts as that number);
    every other field is text. A field missing from the records is NULL, except
    that missing time, body style and make become the text ``'NaN'``, as an
    absent field did in the original extraction. Extra fields are dropped and
    repeated records stay. Columns named in ``keep`` are carried along at the end.
    """
    present = set(records.columns)
    types = dict(records.dtypes)
    cols = []
    for field in schemas.TICKET_SCHEMA.fields:
        name = field.name
        if name == schemas.TICKET_KEY:
            if name not in present:
                value = F.lit(None).cast("long")
            elif types[name] in ("bigint", "int", "smallint", "tinyint"):
                value = F.col(name).cast("long")
            else:
                value = F.col(name).cast("string").try_cast("long")
        else:
            value = F.col(name).cast("string") if name in present else F.lit(None).cast("string")
            if name in schemas.NAN_FILLED_FIELDS:
                value = cleanse.text_or_nan(value)
        cols.append(value.alias(name))
    return records.select(*cols, *keep)


def enrich(conformed: DataFrame) -> DataFrame:
    """Add the standardized colour code and the year/month partition columns."""
    return conformed.withColumns({
        "vehicle_color_standardized": cleanse.color_code("vehicle_color"),
        **cleanse.partition_columns("issue_date"),
    })


def staged_view(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The staging rows that landing then staging ``records`` produces, without the round trip.

    Used where a job reads tickets directly instead of a staged landing zone.
    """
    landed = enrich(conform(records, keep))
    return landed.select(*[f.name for f in schemas.STAGED_SCHEMA.fields], *keep)
