"""Best-fit-decreasing packing of tokenized documents into fixed-length sequences.

Packing in order of decreasing length makes documents of one length
interchangeable, and so are sequences with the same free space. The whole
packing therefore follows from the number of documents per length, a table with
at most ``capacity`` rows for a corpus of any size. A segment tree over free
capacities finds the tightest open sequence for each step; each document then
looks up its own place by its rank among the documents of its length.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbstone.llm.common import BoundedCache, read_table, stored, texts_of

SEQUENCE_TOKENS = 2048
END_ID = 0
# Words whose ids a task remembers (some 100 bytes each).
REMEMBERED_WORDS = 200_000
# Python counts these control characters as white space, the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
BLANKS = re.compile(rf"[^\S{SEPARATORS}]+")


class CapacityTree:
    """Segment tree over the free capacities 0..n that tells which ones have open sequences."""

    def __init__(self, n: int) -> None:
        self.size = 1 << n.bit_length()
        self.open = [False] * (2 * self.size)

    def set(self, capacity: int, is_open: bool) -> None:
        i = capacity + self.size
        while i and self.open[i] != is_open:
            self.open[i] = is_open
            i //= 2
            if i:
                is_open = self.open[2 * i] or self.open[2 * i + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest capacity of at least ``length`` with an open sequence."""
        i = length + self.size
        if self.open[i]:
            return length
        while i > 1 and (i % 2 or not self.open[i + 1]):
            i //= 2
        if i <= 1:
            return None
        i += 1
        while i < self.size:
            i = 2 * i if self.open[2 * i] else 2 * i + 1
        return i - self.size


def plan_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over ``counts`` documents per length.

    Returns rows (length, first_rank, docs_per_sequence, first_sequence, offset),
    ordered by length and rank: the documents of that length from ``first_rank``
    on fill consecutive sequences, each taking ``docs_per_sequence`` of them from
    ``offset`` on. The result is the same as placing documents one by one.
    """
    tree = CapacityTree(capacity)
    ranges: dict[int, list[tuple[int, int]]] = {}
    runs, next_sequence = [], 0

    def put(free: int, first: int, n: int) -> None:
        ranges.setdefault(free, []).append((first, n))
        tree.set(free, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = tree.tightest(length)
            if free is None:
                n = max(1, left // (capacity // length))
                put(capacity, next_sequence, n)
                next_sequence += n
                continue
            first, n = ranges[free].pop()
            if not ranges[free]:
                tree.set(free, False)
            per = min(free // length, left)
            used = min(n, left // per)
            runs.append((length, rank, per, first, capacity - free))
            rank, left = rank + per * used, left - per * used
            if used < n:
                put(free, first + used, n - used)
            if free > per * length:
                put(free - per * length, first, used)
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Every row gets a place; places in a sequence leave no gap and do not overlap.
    Rows of equal length are interchangeable, so ties and repeated rows are placed
    like any others. Columns named ``__slice``, ``__nth`` or ``__before`` are reserved.
    """

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            lengths = batch["length"].to_numpy()
            nth = batch.groupby("length").cumcount().to_numpy() + seen[lengths]
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield batch.assign(__nth=nth)

    schema = T.StructType([*pieces.schema.fields, T.StructField("__slice", T.IntegerType()),
                           T.StructField("__nth", T.LongType())])
    # Stored before numbering, so that no task needs a second Python process beside the
    # one that made the pieces, and after it, so that a repeated task changes no number.
    pieces = stored(pieces, "pieces")
    numbered = stored(
        pieces.withColumn("__slice", F.spark_partition_id()).mapInPandas(number, schema), "packing")
    per_slice = numbered.groupBy("length", "__slice").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("length").orderBy("__slice").rowsBetween(
        Window.unboundedPreceding, -1)
    before = per_slice.select(
        "length", "__slice", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    counts = {r["length"]: r["n"] for r in
              per_slice.groupBy("length").agg(F.sum("__n").alias("n")).collect()}
    runs = plan_runs(counts, capacity)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        span = int(runs[:, 1].max(initial=0)) + 2
        for batch in batches:
            length = batch["length"].to_numpy(np.int64)
            rank = (batch["__before"] + batch["__nth"]).to_numpy(np.int64)
            run = runs[_last_at_or_before(runs, length, rank, span)]
            k = rank - run[:, 1]
            yield batch.drop(columns=["__slice", "__nth", "__before"]).assign(
                sequence_id=run[:, 3] + k // run[:, 2],
                offset=run[:, 4] + k % run[:, 2] * length)

    out = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                        T.StructField("offset", T.LongType())])
    ranked = numbered.join(before, ["length", "__slice"]).select(*numbered.columns, "__before")
    return ranked.mapInPandas(place, out)


def _last_at_or_before(runs: np.ndarray, length: np.ndarray, rank: np.ndarray,
                       span: int) -> np.ndarray:
    """Index of each row's run: the last of its length that starts at or before its rank."""
    found = np.searchsorted(runs[:, 0] * span + runs[:, 1],
                            length * span + np.minimum(rank, span - 1), side="right")
    return found - 1


class WordIds:
    """Token ids of words as little-endian 32-bit integers, as the tokenizer file gives them.

    The tokenizer drops white space and never joins words, so a text's ids are
    those of its words in turn. A word of letters, perhaps with a full stop or
    comma behind it, goes straight to the merge model; any other takes the
    tokenizer's whole path, as does a text that holds one of the tokens added to
    the model, such as the end of a text, since these may stand inside a word.
    """

    def __init__(self, path: str) -> None:
        import unicodedata

        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.is_normal = unicodedata.is_normalized
        self.marks = {m: self._whole(m) for m in ".,"}
        self.cores = BoundedCache(self._core, REMEMBERED_WORDS // 2)
        self.words = BoundedCache(self._word, REMEMBERED_WORDS)

    def _whole(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _core(self, letters: str) -> bytes:
        # The merge model reads bytes written as characters; for ASCII letters they are the same.
        symbols = letters if letters.isascii() else self.to_bytes.pre_tokenize_str(letters)[0][0]
        ids = [token.id for token in self.model.tokenize(symbols)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        core, mark = (word[:-1], word[-1]) if word[-1] in self.marks else (word, "")
        small = core.lower()
        if small.isalpha() and "Σ" not in core and self.is_normal("NFC", core):
            return self.cores[small] + self.marks.get(mark, b"")
        return self._whole(word)

    def ids(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return self._whole(text)
        if any(mark in text for mark in SEPARATORS):
            return b"".join(self.words[w] for w in BLANKS.split(text) if w)
        return b"".join(map(self.words.__getitem__, text.split()))


_TOKENIZERS: dict[str, WordIds] = {}


def tokenizer_for(path: str) -> WordIds:
    """One tokenizer per Python worker and file."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordIds(path)
    return _TOKENIZERS[path]


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                     keep_ids: bool = False) -> DataFrame:
    """Token ids of each whole text and a closing id 0, cut into pieces of ``capacity`` ids.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, with ``keep_ids``, the
    ids themselves as an array. Only documents longer than ``capacity`` are cut. A
    null or empty text is a document of the closing id alone; repeated rows are
    tokenized each; other columns are ignored.
    """
    schema = "doc_id long, piece int, start long, length int, ids_crc32 long"
    step = 4 * capacity

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer_for(tokenizer_path)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = words.ids(text) + end
                for i, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    row = (doc_id, i, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<u4")) if keep_ids else row)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            columns = list(zip(*rows)) or [[]] * (5 + keep_ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names[:len(columns)])

    return texts_of(docs).mapInArrow(tokenize, schema + (", ids array<int>" if keep_ids else ""))


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and pack the pieces into sequences of at most 2048 tokens."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return pack(tokenized_pieces(docs, f"{folder}/word_bpe_49k.json"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of a folder of tables; one row per piece."""
    packed = pack_documents(read_table(spark, folder, "documents"))
    return packed.withColumn("length", F.col("length").cast("long"))
