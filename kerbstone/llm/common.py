"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone import session
from kerbstone.session import discard, stored, stored_at

# Rows per Arrow batch: a task holds one batch of whole texts at a time.
TEXTS_PER_BATCH = 1000
HASH_SEED = 42

__all__ = ["BoundedCache", "discard", "prepare", "read_table", "shingle_hashes", "stored", "stored_at", "texts_of"]


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the operators rely on."""
    session.configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    return spark


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def texts_of(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the whole text of each row; a null text is the empty text."""
    return df.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias(text))


def shingle_hashes(text: str, words_each: int) -> np.ndarray:
    """XXH64 of every run of ``words_each`` words, joined by spaces, in order and with repeats.

    ASCII letters are lowered and words end at ASCII white space. With fewer words
    the whole sequence is the only shingle; without words there is none.
    """
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    next_word = np.cumsum([len(w) + 1 for w in words])
    ends = (next_word[min(words_each, len(words)) - 1:] - 1).tolist()
    starts = [0, *next_word[:len(ends) - 1].tolist()]
    return np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)),
                       np.uint64, len(ends))


class BoundedCache(dict):
    """A memo of ``compute`` that starts afresh when it holds ``limit`` entries.

    Frequent words are looked up again and again, so a bounded memo saves nearly
    all the work; the limit changes only how often a value is computed.
    """

    def __init__(self, compute: Callable[[Any], Any], limit: int) -> None:
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key: Any) -> Any:
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value
