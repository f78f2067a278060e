"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints that differ in few bits agree in all but a few blocks of bits,
so pairs are looked for among fingerprints that share some blocks. Each
fingerprint has a table of its Hamming distances to fixed reference
fingerprints. Distances to the same reference differ by no more than the two
fingerprints do, so a pair whose tables differ more at any place is discarded,
and only survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm.common import read_table, shingle_hashes, stored, texts_of
from kerbstone.llm.linking import components, local_components, spread_groups, whole_groups

SHINGLE_WORDS = 3
MAX_BITS = 3
REFERENCES = 16
# Fingerprints compared in one cell; larger groups are spread over several cells.
CELL_ROWS = 4000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats included.

    A bit is set if it is set in over half the shingle hashes; without words the
    fingerprint is zero.
    """
    hashes = shingle_hashes(text, shingle_words)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint of each whole text as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()],
                            np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return texts_of(docs).mapInArrow(run, "doc_id long, bits long")


def reference_distances(bits: np.ndarray) -> np.ndarray:
    """Hamming distances of each fingerprint to the reference fingerprints, one row each."""
    references = np.random.default_rng(0).integers(0, 2**64, REFERENCES, np.uint64, endpoint=False)
    return np.bitwise_count(bits[:, None] ^ references).astype(np.int16)


def near_pairs(group: np.ndarray, bits: np.ndarray, max_bits: int) -> np.ndarray:
    """Each row's smallest linked row, over the links between rows of one group.

    Rows are taken in order of their distance to the first reference, so that each
    is compared only with the next ones within ``max_bits`` of it.
    """
    table = reference_distances(bits)
    order = np.lexsort([table[:, 0], group])
    group, table, bits = group[order], table[order], bits[order]
    label = np.arange(len(bits))
    for k in range(1, len(bits)):
        i = np.flatnonzero((group[k:] == group[:-k]) & (table[k:, 0] - table[:-k, 0] <= max_bits))
        if not len(i):
            break
        i = i[label[i] != label[i + k]]
        i = i[np.abs(table[i + k] - table[i]).max(axis=1, initial=0) <= max_bits]
        i = i[np.bitwise_count(bits[i + k] ^ bits[i]) <= max_bits]
        if len(i):
            label = label[local_components(len(bits), label[i], label[i + k])[label]]
    smallest = np.empty_like(order)
    smallest[order] = order[label]
    return smallest


def links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``-``b`` that join all rows ``id, bits`` at most ``max_bits`` apart, directly or not.

    ``bits`` must be distinct. Every pair that close shares two of ``max_bits + 2``
    blocks of bits, whichever blocks the differing bits fall into.
    """
    n = max_bits + 2
    block = [sum(1 << b for b in range(i, 64, n)) for i in range(n)]
    masks = [x | y for x, y in combinations(block, 2)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    keyed = classes.select("id", "bits", F.posexplode(F.array(*[
        F.col("bits").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "shared"))
    cells = spread_groups(keyed, ["mask", "shared"], "bits", CELL_ROWS).select("id", "bits", "cell")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "cell"):
            ids = rows["id"].to_numpy()
            to = near_pairs(rows["cell"].to_numpy(), rows["bits"].to_numpy().view(np.uint64), max_bits)
            linked = to != np.arange(len(to))
            yield pd.DataFrame({"a": ids[linked], "b": ids[to[linked]]})

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``, the smallest document reachable over near pairs.

    Null and empty texts have fingerprint zero and link like any other. Documents
    with equal fingerprints are one class, represented by the smallest id, so
    copies are never compared with each other. Rows that repeat a ``doc_id`` are
    returned each. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = marked.groupBy("bits").agg(F.min("doc_id").alias("id"))
    found = components(links(classes, max_bits)).withColumnRenamed("node", "id")
    named = classes.join(found, "id", "left").select(
        "bits", F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document of a folder of tables."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
