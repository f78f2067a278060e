"""Second-batch tickets that change a ticket already extracted, and what they change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone import schemas

KEY = schemas.TICKET_KEY


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def changed_columns(first: DataFrame, late: DataFrame) -> DataFrame:
    """One row per late row whose number was extracted but whose content matches no version.

    ``changed_columns`` names, in table column order, the fields whose late value
    equals none of that number's earlier values (NULLs equal each other).
    Everything is joins and aggregations on (number, column, value): no pair of
    rows within a ticket number is ever formed, so a number with many copies
    costs no more than its copies.
    """
    fields = schemas.TICKET_FIELDS
    values = fields[1:]
    # A late row is identified by its file and position, so copies stay apart.
    late_rows = late.select(
        *fields, F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__row"),
    )
    # Only earlier rows of numbers that the late batch carries can matter.
    late_numbers = late_rows.select(KEY).distinct()
    earlier = first.select(*fields).join(late_numbers, KEY, "left_semi")
    known = earlier.select(KEY).distinct()
    candidates = late_rows.join(known, KEY, "left_semi")
    versions = earlier.distinct()
    changed = candidates.join(versions, _null_safe(candidates, versions, fields), "left_anti")

    def cells(df: DataFrame, extra: list[str]) -> DataFrame:
        return df.select(KEY, *extra, F.explode(F.array(*[
            F.struct(F.lit(i).alias("pos"), F.lit(c).alias("name"),
                     F.col(c).cast("string").alias("value"))
            for i, c in enumerate(values)
        ])).alias("cell")).select(KEY, *extra, "cell.*")

    numbers = changed.select(KEY).distinct()
    late_cells = cells(changed, ["__file", "__row"])
    known_cells = cells(earlier.join(numbers, KEY, "left_semi"), []).distinct()
    unmatched = late_cells.join(
        known_cells,
        (late_cells[KEY] == known_cells[KEY]) & (late_cells["name"] == known_cells["name"])
        & late_cells["value"].eqNullSafe(known_cells["value"]),
        "left_anti",
    )
    names = unmatched.groupBy(KEY, "__file", "__row").agg(
        F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("__cols")
    )
    out = changed.select(KEY, "__file", "__row").join(names, [KEY, "__file", "__row"], "left")
    return out.select(
        KEY,
        F.coalesce(F.transform("__cols", lambda x: x["name"]),
                   F.array().cast("array<string>")).alias("changed_columns"),
    )


def _corrections_sql() -> str:
    fields = schemas.TICKET_FIELDS
    values = fields[1:]
    as_text = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in values)
    same_row = " AND ".join(f"t.{c} IS NOT DISTINCT FROM l.{c}" for c in values)
    positions = ", ".join(f"('{c}', {i})" for i, c in enumerate(values))
    return f"""
WITH late AS (SELECT *, row_number() OVER () AS lid FROM late_tickets),
changed AS (
  SELECT l.* FROM late l
  WHERE l.summons_number IN (SELECT summons_number FROM tickets)
    AND NOT EXISTS (SELECT 1 FROM tickets t
                    WHERE t.summons_number = l.summons_number AND {same_row})
),
positions(name, pos) AS (VALUES {positions}),
changed_text AS (SELECT lid, summons_number, {as_text} FROM changed),
known_text AS (
  SELECT summons_number, {as_text} FROM tickets
  WHERE summons_number IN (SELECT summons_number FROM changed)
),
late_cells AS (
  SELECT * FROM changed_text UNPIVOT INCLUDE NULLS (value FOR name IN ({", ".join(values)}))
),
known_cells AS (
  SELECT DISTINCT * FROM known_text
  UNPIVOT INCLUDE NULLS (value FOR name IN ({", ".join(values)}))
),
unmatched AS (
  SELECT c.lid, c.name, p.pos FROM late_cells c JOIN positions p ON c.name = p.name
  WHERE NOT EXISTS (SELECT 1 FROM known_cells k
                    WHERE k.summons_number = c.summons_number AND k.name = c.name
                      AND k.value IS NOT DISTINCT FROM c.value)
)
SELECT ch.summons_number,
       coalesce((SELECT list(u.name ORDER BY u.pos) FROM unmatched u WHERE u.lid = ch.lid),
                []::VARCHAR[]) AS changed_columns
FROM changed ch
"""


CORRECTIONS_IGNORED_REPORT_SQL = _corrections_sql()
