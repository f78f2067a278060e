"""Encoding texts to SentencePiece ids, and ids back to texts, from a BPE model file.

Byte-pair merging has a property that makes encoding a walk from left to right:
every prefix of a text has exactly one possible last token. A token that ends at
some place is that last token if it and the last token before it are compatible,
which means that merging the two tokens' text alone leaves just these two. An
automaton finds all tokens that end at a place, the compatibility test picks one,
and the ids are read backwards from the end. Time is linear in the text, also
for very long runs without a space.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm.common import BoundedCache, read_table, texts_of

SPACE = "▁"  # the mark that stands for a space in pieces
REMEMBERED_WORDS = 600_000
REMEMBERED_PAIRS = 600_000
NORMAL, UNKNOWN, BYTE = 1, 2, 6  # piece types of the model file

# A byte that starts no valid character decodes to one replacement character.
codecs.register_error("replace_each_byte", lambda e: ("�", e.start + 1))


class PieceModel:
    """A BPE model with byte fallback that keeps white space as it is."""

    def __init__(self, path: str) -> None:
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        norm = model.normalizer_spec
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix):
            raise ValueError(f"{path}: only BPE models that keep texts as they are can be read")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces)
                         if p.type == BYTE}
        self.bytes_of = [
            bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE
            else p.piece.replace(SPACE, " ").encode() if p.type == NORMAL
            else model.trainer_spec.unk_surface.encode() if p.type == UNKNOWN else b""
            for p in model.pieces]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # Where no piece runs on into the next word or line, words can be encoded alone.
        self.by_word = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids)
        self.intact = BoundedCache(lambda pair: self.merge("".join(pair)) == [*filter(None, pair)],
                                   REMEMBERED_PAIRS)
        self.words = BoundedCache(
            lambda w: self.encode_run(w if w[:1] == "\n" else SPACE + w), REMEMBERED_WORDS)

    def merge(self, text: str) -> list[str]:
        """The merging rule itself: join the best-scored neighbours, leftmost first, to the end."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self.scores), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def encode_run(self, text: str) -> bytes:
        """Ids of ``text``, spaces already marked, as little-endian 32-bit integers."""
        last = [""] * (len(text) + 1)
        for end, piece in self.automaton.iter(text):
            if not last[end + 1] and self.intact[last[end + 1 - len(piece)], piece]:
                last[end + 1] = piece
        ids, at = [], len(text)
        while at:
            if last[at]:
                ids.append(self.ids[last[at]])
                at -= len(last[at])
            else:  # a character outside the vocabulary
                ids += [self.byte_ids[b] for b in reversed(text[at - 1].encode())]
                at -= 1
        return np.array(ids[::-1], "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if not self.by_word or text[0] == " " or "  " in text or SPACE in text:
            return self.encode_run(SPACE + text.replace(" ", SPACE))
        return b"".join(map(self.words.__getitem__, text.replace("\n", " \n").split(" ")))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        joined = b"".join(map(self.bytes_of.__getitem__, ids))
        return joined.removeprefix(b" ").decode("utf-8", "replace_each_byte")


_MODELS: dict[str, PieceModel] = {}


def model_for(path: str) -> PieceModel:
    """One model per Python worker and file."""
    if path not in _MODELS:
        _MODELS[path] = PieceModel(path)
    return _MODELS[path]


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the ids of each whole text without begin or end ids.

    A null or empty text has no ids. Repeated rows are encoded each; other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_for(model_path)
        for batch in batches:
            encoded = [model.encode(t) for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(encoded), "<i4"))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return texts_of(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text of the ids, to ``doc_id, ids``; null ids give the empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_for(model_path)
        for batch in batches:
            column = batch.column(1)
            ends = pc.list_value_length(column).fill_null(0).to_numpy().cumsum().tolist()
            ids = column.flatten().to_numpy().tolist()
            texts = [model.decode(ids[a:b]) for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")


def piece_round_trip(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Encode and decode all documents; return the number of ids and digests of both results."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    both = decode(encode(read_table(spark, folder, "documents"), path), path)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
