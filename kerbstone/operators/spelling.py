"""Nearest known spellings of hand-typed texts, by edit distance.

Two texts one edit apart become equal once at most one character is left out of each, so
an equality join on such shortened texts finds them. Only texts without so near a
neighbour are compared with every known one, in blocks of bounded size.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.operators import relational as rel

# Longer texts would have too many shortened forms; they are compared in blocks.
INDEXED_LENGTH = 40
KNOWN_PER_BLOCK = 1000


def _comparable(texts: DataFrame) -> DataFrame:
    """Rows whose ``text`` says something, with the form that distances are taken of."""
    form = F.translate(F.trim("text"), ascii_lowercase, ascii_uppercase)
    return texts.where("text <> 'NaN'").withColumn("form", form).where("form <> ''")


def _shortened(form: str) -> Column:
    """The text itself, and all texts that lack one of its characters."""
    without_one = F.transform(F.sequence(F.lit(1), F.length(form)),
                              lambda i: F.overlay(F.col(form), F.lit(""), i, F.lit(1)))
    return F.explode(F.array_distinct(F.concat(F.array(form), without_one)))


def nearest(missing: DataFrame, known: DataFrame) -> DataFrame:
    """Each ``text`` of ``missing`` with the known texts of its ``field`` at the smallest distance.

    Distance counts inserted, deleted and replaced characters, regardless of outer blanks
    and of the case of a-z. All known texts at the smallest distance are returned, as
    ``suggestion`` and ``distance`` beside the columns of ``missing``. NULL, blank and
    'NaN' texts are left out on both sides. Texts must be unique within a field.
    """
    missing = _comparable(missing)
    known = _comparable(known.select("field", "text")).select(
        "field", F.col("text").alias("suggestion"), F.col("form").alias("known_form"))

    near = missing.where(F.length("form") <= INDEXED_LENGTH).withColumn("short", _shortened("form")).join(
        known.where(F.length("known_form") <= INDEXED_LENGTH + 1).withColumn("short", _shortened("known_form")),
        ["field", "short"],
    ).drop("short").distinct().withColumn("distance", F.levenshtein("form", "known_form")).where(
        "distance <= 1").drop("known_form").checkpoint(eager=True)

    blocks = 1 + known.count() // KNOWN_PER_BLOCK
    listed = known.groupBy("field", F.pmod(F.xxhash64("suggestion"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("suggestion", "known_form")).alias("known")).drop("block")
    far = missing.join(near, ["field", "text"], "left_anti").join(
        rel.sized_broadcast(listed, KNOWN_PER_BLOCK), "field",
    ).withColumn("known", F.transform("known", lambda k: F.struct(
        F.levenshtein(F.col("form"), k["known_form"]).alias("distance"), k["suggestion"].alias("suggestion")))
    ).withColumn("least", F.array_min("known")["distance"]).withColumn(
        "known", F.explode(F.filter("known", lambda k: k["distance"] == F.col("least")))
    ).select("*", "known.*").drop("known", "least")

    least = F.min("distance").over(Window.partitionBy("field", "text"))
    return near.unionByName(far).withColumn("least", least).where("distance = least").drop("least", "form")
