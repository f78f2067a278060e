"""Document fingerprints that estimate how much of one text another contains.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range.
Whether a shingle is kept depends on nothing but the shingle, so fingerprints of
texts of very different length compare shingle by shingle, and the hashes of two
fingerprints together are those of all shingles of both texts. A text too short to have
a hash below the fraction gets a marked fingerprint, which only tells it from other
such texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbstone.llm.common import BoundedCache, shingle_hashes

SHINGLE_WORDS = 5
KEPT_FRACTION = 1 / 4
SHORT = "~"


def fingerprint(text: str) -> str:
    """The kept shingle hashes of ``text`` in ascending order, 16 hex digits each, space-joined.

    If all hashes of a text lie above the threshold, the result is ``SHORT`` and the smallest
    of them, so that only texts without words have an empty fingerprint.
    """
    hashes = np.unique(shingle_hashes(text, SHINGLE_WORDS))
    kept = int(np.searchsorted(hashes, np.uint64(int(KEPT_FRACTION * 2**64))))
    mark = SHORT if len(hashes) and not kept else ""
    return mark + hashes[:kept or 1].astype(">u8").tobytes().hex(" ", 8)


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint for each text column named in ``columns`` (text to fingerprint).

    Null texts count as empty. A text that follows itself in another column or row,
    as neighbours do, is hashed once. Existing columns of the new names are replaced.
    """
    kept = df.drop(*columns.values())
    schema = T.StructType([*kept.schema.fields,
                           *(T.StructField(n, T.StringType()) for n in columns.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent = BoundedCache(fingerprint, 16)
        for batch in batches:
            texts = [batch.column(c).to_pylist() for c in columns]
            rows = [[recent[t or ""] for t in row] for row in zip(*texts)]
            new = [pa.array(c, pa.string()) for c in zip(*rows)] or [
                pa.array([], pa.string()) for _ in columns]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *new], [*batch.schema.names, *columns.values()])

    return kept.mapInArrow(run, schema)


def likeness(a: str, b: str) -> Column:
    """The share of the smaller fingerprint's hashes that the other one holds, 0 to 1.

    It estimates how much of the smaller text the larger one contains. Equal fingerprints
    are alike, also empty ones. A text that is too short for a hash below the threshold
    cannot be found in a longer one this way: its likeness to any other fingerprint is 0,
    which then says nothing about the texts.
    """
    x, y = F.split(a, " "), F.split(b, " ")
    shared = F.size(F.array_intersect(x, y)) / F.least(F.size(x), F.size(y))
    return F.when(F.col(a) == F.col(b), F.lit(1.0)).otherwise(shared)
