"""Log probabilities of texts under a model learned from a corpus.

The model is a probabilistic suffix tree over words. Its symbols are all words seen
at least twice, one symbol for all rarer ones, and the edge of a text. The tree keeps a
context of up to ``CONTEXT_SYMBOLS`` symbols if it predicts the next one differently from
the next shorter context, and a symbol is scored in the state of the longest kept suffix.
A rarer word also pays for its own share among the rarer ones; all unknown words are one
more.

Texts are cut into words once, in slices of some million words that are numbered
within their slice. Only the distinct words of a slice travel to the corpus counts
and back. The tree grows with the corpus, so no task holds it whole: each place in a text
travels to the cell that holds the part of the tree for the symbol before it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone import session
from kerbstone.llm.common import discard, read_table, stored, stored_at
from kerbstone.operators.relational import assign_keys

SLICE_WORDS = 3_000_000
# Distinct words of a slice handed to Spark at a time.
WORDS_PER_BATCH = 50_000
# Places in texts that one cell of the tree is meant for.
CELL_TOKENS = 1_000_000
# Places in texts that are packed for the cells at a time.
PLACES_AT_ONCE = 1_000_000
# Symbols in the longest contexts. Each further one costs four bytes for every word.
CONTEXT_SYMBOLS = 3
# A symbol of its own goes to words seen so often.
MIN_COUNT = 2
# Kullback-Leibler divergence, in nats, from the next shorter context.
MIN_DIVERGENCE = 0.01
EDGE, RARE, FIRST_WORD = 1, 2, 3
LOW_BITS = (1 << 32) - 1


def sliced_words(docs: DataFrame) -> DataFrame:
    """Cut ``doc_id, text, learn`` into numbered words.

    Returns, told apart by null columns, a row per text (``slice, doc_id, learn, words``: the
    packed numbers of its words) and a row per distinct word of a slice (``slice, word,
    number, n``: how often it occurs in texts to learn from).
    """
    fields = [("slice", pa.int64()), ("doc_id", pa.int64()), ("learn", pa.bool_()),
              ("words", pa.binary()), ("word", pa.binary()), ("number", pa.int32()), ("n", pa.int64())]
    names = [f for f, _ in fields]

    def rows(**columns: list) -> pa.RecordBatch:
        size = len(columns["slice"])
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f], k) if f in columns else pa.nulls(size, k) for f, k in fields], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, learned, seen, at = _numbering(), np.zeros(0, np.int64), 0, None

        def words() -> Iterator[pa.RecordBatch]:
            count = np.zeros(len(numbers), np.int64)
            count[:len(learned)] = learned
            for i, some in enumerate(batched(numbers, WORDS_PER_BATCH)):
                first, end = i * WORDS_PER_BATCH, i * WORDS_PER_BATCH + len(some)
                yield rows(slice=[at] * len(some), word=some, number=range(first, end),
                           n=count[first:end])

        for batch in batches:
            ids, texts, learn, part = (c.to_pylist() for c in batch.columns)
            if at is None:
                at = part[0] << 32 if part else None
            packed = []
            for text, use in zip(texts, learn):
                tokens = text.encode().lower().split()
                coded = np.fromiter(map(numbers.__getitem__, tokens), np.uint32, len(tokens))
                packed.append((at, coded))
                seen += len(tokens)
                if use and len(tokens):
                    found, n = np.unique(coded, return_counts=True)
                    if found[-1] >= len(learned):
                        learned = np.concatenate(
                            [learned, np.zeros(int(found[-1]) + len(learned) + 1, np.int64)])
                    learned[found] += n
                if seen >= SLICE_WORDS:
                    learned = learned[:len(numbers)]
                    yield from words()
                    numbers, learned, seen, at = _numbering(), np.zeros(0, np.int64), 0, at + 1
            yield rows(slice=[s for s, _ in packed], doc_id=ids, learn=learn,
                       words=[c.tobytes() for _, c in packed])
        if numbers:
            learned = learned[:len(numbers)]
            yield from words()

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "learn",
                       F.spark_partition_id().cast("long").alias("part")).mapInArrow(
        run, "slice long, doc_id long, learn boolean, words binary, word binary, number int, n long")


def _numbering() -> defaultdict:
    """A dictionary that gives each new key the next number."""
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


@dataclass(frozen=True)
class Symbols:
    """How often each symbol was learned, and the cells of the tree.

    Words are numbered by falling count, so the first number of each count tells them all.
    """

    firsts: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    alphabet: int
    cells: int
    part_tokens: int

    def count(self, symbol: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.firsts, symbol, side="right") - 1]

    def parts(self, last: np.ndarray) -> np.ndarray:
        """Over how many cells the contexts that end with a symbol are spread."""
        return np.clip(-(-self.count(last) // self.part_tokens), 1, self.cells)

    def cell(self, last: np.ndarray, part: np.ndarray) -> np.ndarray:
        return (_mixed(last) + part) % self.cells


def _mixed(symbol: np.ndarray) -> np.ndarray:
    return (symbol.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)


def places(symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next symbol, its text and its context, the nearest symbol first, at each place.

    ``symbols`` are those of all texts in turn, without edges; each text starts after one edge
    and ends with another. A context symbol is 0 where it would lie before the start.
    """
    text = np.repeat(np.arange(len(lengths)), lengths + 2)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(lengths + 2) - lengths - 2, lengths + 2)
    spelled = np.full(len(text), EDGE, np.int64)
    spelled[(nth > 0) & (nth <= lengths[text])] = symbols
    at = np.flatnonzero(nth)
    context = [np.where(nth[at] >= back, spelled[at - back], 0) for back in range(1, CONTEXT_SYMBOLS + 1)]
    return spelled[at], text[at], *context


def _states(group: np.ndarray, n: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, ...]:
    """Totals and numbers of followers of contexts, zero if not kept, and shares of next symbols.

    Takes and returns a value for each pair of a context and a next symbol, ordered by
    ``group``, the number of the context; ``shorter`` is the share of that symbol after the
    next shorter context.
    """
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    total, followers = np.add.reduceat(n, first), np.add.reduceat((n > 0).astype(np.float64), first)
    share = n / np.maximum(total, 1)[group]
    ratio = np.where(n > 0, share, 1) / np.where(n > 0, shorter, 1)
    kept = np.add.reduceat(share * np.log(ratio), first) >= MIN_DIVERGENCE
    return (total * kept)[group], (followers * kept)[group], share


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Numbers of the runs of equal keys."""
    new = np.append(False, np.logical_or.reduce([k[1:] != k[:-1] for k in keys]))
    return np.cumsum(new)


def _smoothed(n: np.ndarray, total: np.ndarray, followers: np.ndarray, p: np.ndarray) -> np.ndarray:
    return np.where(total > 0, (n + followers * p) / np.maximum(total + followers, 1), p)


def log10_in_cell(following: np.ndarray, learn: np.ndarray, context: list[np.ndarray],
                  pairs: np.ndarray, pair_counts: np.ndarray, symbols: Symbols) -> np.ndarray:
    """Log10 probability of the symbol at each place, given all places of the corpus in one cell.

    Each state is smoothed with the next shorter one, the last with equal shares. ``pairs``
    are symbols with the next one in the lower 32 bits, counted over the whole corpus, for
    the symbols whose contexts are spread over several cells.
    """
    last, *older = context
    local = learn & (symbols.parts(last) == 1)
    pair, of = np.unique(np.append(last << 32 | following, pairs), return_inverse=True)
    n = np.bincount(of, np.append(local, pair_counts), len(pair))
    single = symbols.count(pair & LOW_BITS)
    tokens, seen = symbols.tokens, symbols.distinct
    p = (single + seen / symbols.alphabet) / max(tokens + seen, 1) if tokens else 1 / symbols.alphabet
    group = _groups(pair >> 32)
    total, followers, share = _states(group, n, single / max(tokens, 1))
    p, place = _smoothed(n, total, followers, p), of[:len(last)]

    # Contexts with their next symbols are numbered in order, so those of one context stay
    # together when an older symbol is put before them.
    for symbol in older:
        longer, place = np.unique(symbol << 32 | place, return_inverse=True)
        n, of, symbol = np.bincount(place, learn, len(longer)), longer & LOW_BITS, longer >> 32
        group = _groups(symbol, group[of])
        total, followers, share = _states(group, n, share[of])
        p = _smoothed(n, np.where(symbol > 0, total, 0), followers, p[of])
    return np.log10(p)[place]


def score(docs: DataFrame, cell_tokens: int = CELL_TOKENS) -> DataFrame:
    """Score each whole text of ``doc_id, text, learn`` after learning from rows where ``learn`` is true.

    ASCII letters are lowered; the tokens are the words between ASCII white space and
    one end per text. Returns ``doc_id``; ``n_tokens``; ``n_known``, the tokens seen in
    learning; ``train_tokens``, the number of tokens learned from; ``base_score``, the log10
    probability under counts with one added; and ``score`` under the model. Null and empty
    texts consist of the end alone. Repeated rows are learned and scored each. The size of
    the tree's cells, ``cell_tokens``, does not change the result.
    """
    docs = docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    spark = docs.sparkSession
    cut_folder, vocabulary_folder = (session.work_dir(spark, n) for n in ("words", "vocabulary"))
    cut = stored_at(sliced_words(docs), cut_folder)
    words = cut.where("word IS NOT NULL").select("slice", "word", "number", "n")
    vocabulary = stored_at(words.groupBy("word").agg(F.sum("n").alias("n")), vocabulary_folder)
    # As text, since pandas would round long ids beside null ones.
    texts = cut.where("words IS NOT NULL").select(
        "slice", F.col("doc_id").cast("string").alias("doc_id"), "learn", "words")
    ends, all_places = texts.agg(
        F.count_if("learn"), F.sum(F.octet_length("words") / 4 + 1).cast("long")).first()
    # Words per count: at most as many rows as the square root of twice the corpus.
    sizes = sorted(((r["n"], r["words"]) for r in vocabulary.groupBy("n").agg(
        F.count(F.lit(1)).alias("words")).collect()), reverse=True)
    tokens = sum(n * w for n, w in sizes) + ends
    distinct = sum(w for n, w in sizes if n) + (ends > 0)
    frequent = [(n, w) for n, w in sizes if n >= MIN_COUNT]
    own = sum(w for _, w in frequent)
    rare_tokens = tokens - ends - sum(n * w for n, w in frequent)
    rare_words = distinct - (ends > 0) - own
    counts = np.array([0, ends, rare_tokens, *(n for n, _ in frequent)], np.int64)
    symbols = Symbols(
        np.cumsum([0, EDGE, RARE - EDGE, FIRST_WORD - RARE, *(w for _, w in frequent)])[:len(counts)],
        counts, tokens, own + (rare_tokens > 0) + (ends > 0), own + 2,
        cells=1 + (all_places or 0) // cell_tokens,
        part_tokens=max(1, cell_tokens * tokens // (all_places or 1)))

    numbered = assign_keys(
        vocabulary.where(F.col("n") >= MIN_COUNT).select("word", (-F.col("n")).alias("falling")),
        ["falling", "word"], RARE, "symbol").select("word", (-F.col("falling")).alias("n"), "symbol")
    rare = vocabulary.where(F.col("n") < MIN_COUNT).withColumn("symbol", F.lit(RARE))
    weighed = words.select("slice", "word", "number").join(numbered.unionByName(rare), "word").select(
        F.col("slice").alias("of"), "number", "n", "symbol")
    end = (int(ends > 0), float(np.log10((ends + 1) / (tokens + distinct + 1))), 0.0)

    def spell(texts: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        n, symbol = np.zeros(len(values), np.int64), np.zeros(len(values), np.uint32)
        n[values["number"]], symbol[values["number"]] = values["n"], values["symbol"]
        base = np.log10((n + 1) / (tokens + distinct + 1))
        rare = np.where(symbol == RARE, np.log10((n + 1) / (rare_tokens + rare_words + 1)), 0)
        table = np.column_stack([n > 0, base, rare])
        coded = [np.frombuffer(w, np.uint32) for w in texts["words"]]
        sums = np.array([table[c].sum(axis=0) for c in coded]).reshape(-1, 3) + end
        return pd.DataFrame({
            "slice": texts["slice"], "nth": np.arange(len(texts)), "doc_id": texts["doc_id"],
            "learn": texts["learn"], "n_tokens": [len(c) + 1 for c in coded],
            "n_known": sums[:, 0].astype(np.int64), "base_score": sums[:, 1], "rare_score": sums[:, 2],
            "symbols": [symbol[c].tobytes() for c in coded]})

    spelled = stored(texts.groupBy("slice").cogroup(weighed.groupBy("of")).applyInPandas(
        spell, "slice long, nth long, doc_id string, learn boolean, n_tokens long, n_known long, "
               "base_score double, rare_score double, symbols binary"), "symbols")
    # Words are spelled as symbols from here on.
    discard(spark, cut_folder)
    discard(spark, vocabulary_folder)
    texts = spelled.select("slice", "nth", "learn", "symbols")

    def spread_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, learn, (following, text, last, *_) in _places_of(batches):
            counted = learn[text] & (symbols.parts(last) > 1)
            pair, n = np.unique((last << 32 | following)[counted], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    def to_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            last = batch["pair"].to_numpy(np.int64) >> 32
            parts = symbols.parts(last)
            part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            yield batch.loc[batch.index.repeat(parts)].assign(
                at=symbols.cell(np.repeat(last, parts), part))

    pairs = texts.mapInArrow(spread_pairs, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).mapInPandas(to_parts, "pair long, n long, at long")

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, nth, learn, (following, text, last, *older) in _places_of(batches):
            cell = symbols.cell(last, _mixed(older[0]) % symbols.parts(last))
            order = np.argsort(cell << 32 | last, kind="stable")
            found, first = np.unique(cell[order], return_index=True)
            packed = np.stack([following, nth[text] << 1 | learn[text], last, *older], axis=1).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(np.full(len(found), at)),
                 pa.array(map(_pack, np.split(packed[order], first[1:])), pa.binary())],
                ["cell", "slice", "places"])

    def look_up(cells: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        if cells.empty:
            return pd.DataFrame({"slice": [], "texts": [], "sums": []})
        blocks = [_unpack(p, 2 + CONTEXT_SYMBOLS) for p in cells["places"]]
        slices, at = np.unique(cells["slice"], return_inverse=True)
        of = np.repeat(at, [b.shape[1] for b in blocks])
        following, text, *context = np.concatenate(blocks, axis=1).astype(np.int64)
        logs = log10_in_cell(following, text & 1 > 0, context, pairs["pair"].to_numpy(np.int64),
                             pairs["n"].to_numpy(np.int64), symbols)
        texts, at = np.unique(of << 32 | text >> 1, return_inverse=True)
        first = np.flatnonzero(np.diff(texts >> 32)) + 1
        return pd.DataFrame({
            "slice": slices, "texts": [t.astype("<u4").tobytes() for t in np.split(texts, first)],
            "sums": [x.tobytes() for x in np.split(np.bincount(at, logs), first)]})

    def add_up(parts: pd.DataFrame) -> pd.DataFrame:
        texts, sums = b"".join(parts["texts"]), b"".join(parts["sums"])
        total = np.bincount(np.frombuffer(texts, "<u4"), np.frombuffer(sums))
        return pd.DataFrame({"slice": parts["slice"].iloc[0], "nth": np.arange(len(total)), "log10": total})

    cells = texts.mapInArrow(to_cells, "cell long, slice long, places binary")
    sums = cells.groupBy("cell").cogroup(pairs.groupBy("at")).applyInPandas(
        look_up, "slice long, texts binary, sums binary").groupBy("slice").applyInPandas(
        add_up, "slice long, nth long, log10 double")
    return spelled.drop("symbols").join(sums, ["slice", "nth"]).select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_tokens", "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"), "base_score",
        (F.col("rare_score") + F.col("log10")).alias("score"))


def _pack(rows: np.ndarray) -> bytes:
    """Rows of 32-bit numbers, column by column, equal bytes side by side, compressed."""
    planes = np.ascontiguousarray(rows.T).view(np.uint8).reshape(rows.shape[1], -1, 4)
    return zstandard.compress(planes.transpose(0, 2, 1).tobytes(), 1)


def _unpack(packed: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(columns, 4, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[..., 0]


def _places_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The slice, numbers and use of some texts at a time, and their places."""
    for batch in batches:
        of, nth, learn, packed = (batch.column(i) for i in range(4))
        of, nth, learn = of.to_numpy(), nth.to_numpy(), learn.to_numpy(zero_copy_only=False)
        coded = [np.frombuffer(w, np.uint32) for w in packed.to_pylist()]
        lengths = np.array([len(c) for c in coded], np.int64)
        part = _groups(of, np.cumsum(lengths + 1) // PLACES_AT_ONCE)
        for texts in np.split(np.arange(len(of)), np.flatnonzero(np.diff(part)) + 1):
            if len(texts):
                some = np.concatenate([coded[i] for i in texts])
                yield of[texts[0]], nth[texts], learn[texts], places(some, lengths[texts])


def held_out() -> Column:
    """Whether a document is kept from learning: a seventh of all, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of a folder of tables, learning from six in seven."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (~held_out()).alias("learn"))
    return score(docs).withColumn("held_out", held_out())
