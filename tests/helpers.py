"""Small DataFrames built by the tests themselves."""

from __future__ import annotations

from pathlib import Path

from kerbstone import schemas, session


def tickets_df(spark, rows: list[dict]):
    """Tickets with the 40 declared fields; unspecified fields are NULL."""
    names = schemas.TICKET_FIELDS
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schemas.TICKET_SCHEMA)


def lookup_df(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, schemas.LOOKUP_SCHEMAS[name])


def kept_bytes(spark) -> int:
    """Size of all that jobs have left in the shared work folder."""
    root = Path(session.checkpoint_root(spark).removeprefix("file:"))
    return sum(f.stat().st_size for f in root.rglob("*") if f.is_file())
