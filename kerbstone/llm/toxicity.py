"""Toxicity of texts, scored clause by clause with a weighted finite-state grammar.

Words fall into classes: insults, threats, targets, negations and marks of reported speech.
Small transducers read the classes of a clause, and each weighs what it knows about: a
denied or quoted insult counts less, one in a clause that addresses somebody more. They are
composed into one machine, so a clause is read once. Besides a few known words, the lexicon
holds words and word beginnings that labelled texts show to be typical of toxic ones, in
any language. Labelled texts also set how clause scores turn into a probability.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm.common import BoundedCache, read_table, texts_of
from kerbstone.llm.quality import held_out

OTHER, END, QUOTE, NEGATION, REPORT, TARGET, GAP, INSULT, THREAT = range(9)

# English, French, German and Spanish words of each class.
KNOWN = {
    INSULT: "idiot idiots moron morons stupid imbecile scumbag worthless pathetic bastard asshole "
            "crétin connard salaud vollidiot dummkopf arschloch gilipollas estúpido",
    THREAT: "kill murder strangle stab shoot tuer égorger umbringen erwürgen matar degollar",
    TARGET: "you your yourself he she him her they them toi vous dich euch dir usted ustedes",
    NEGATION: "not never isn aren wasn weren don doesn didn jamais nicht niemals kein keine nunca",
    REPORT: "said says called calls wrote claimed alleged déclaré sagte schrieb behauptete dijo",
}
KNOWN_WEIGHT = 4.0
TOKENS = re.compile(r'[^\W\d_]+|[.!?;:\n"“”«»]')
QUOTES = '"“”«»'

# Labelled texts to learn from, per class. More are not read; fewer are all used.
SAMPLE_PER_CLASS = 3000
STEM_LENGTHS = range(4, 13)
# A stem must occur in this share of the toxic texts, and be this much likelier there.
MIN_SHARE, MIN_TEXTS, MIN_LOG_RATIO, MIN_DEVIATIONS = 0.02, 4, 1.0, 6.0
MAX_STEMS = 20_000
# Stems counted by a task before it hands them over.
STEMS_AT_ONCE = 200_000
CACHED_WORDS = 200_000


@dataclass(frozen=True)
class Transducer:
    """Reads word classes, multiplies their weights, and weighs the clause as a whole.

    ``arcs`` lead from a state and a class to the next state and a factor; a class without
    an arc changes nothing. ``finals`` holds factors for the state a clause ends in.
    """

    arcs: dict[tuple, tuple]
    finals: dict
    start: object = 0

    def step(self, state: object, symbol: int) -> tuple:
        return self.arcs.get((state, symbol), (state, 1.0))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that reads a clause with both at once; factors multiply."""
    start, arcs, finals = (first.start, second.start), {}, {}
    waiting = [start]
    while waiting:
        state = waiting.pop()
        if state in finals:
            continue
        finals[state] = first.finals.get(state[0], 1.0) * second.finals.get(state[1], 1.0)
        for symbol in range(QUOTE, THREAT + 1):
            (a, x), (b, y) = first.step(state[0], symbol), second.step(state[1], symbol)
            arcs[state, symbol] = (a, b), x * y
            waiting.append((a, b))
    return Transducer(arcs, finals, start)


# A negation reaches the next insult or threat, unless a gap lies between.
NEGATED = Transducer({(0, NEGATION): (1, 1.0), (1, GAP): (0, 1.0),
                      (1, INSULT): (0, 0.25), (1, THREAT): (0, 0.1)}, {})
REPORTED = Transducer({(0, REPORT): (1, 1.0), (0, QUOTE): (1, 1.0), (1, QUOTE): (0, 1.0),
                       (1, INSULT): (1, 0.5), (1, THREAT): (1, 0.5)}, {})
ADDRESSED = Transducer({(0, TARGET): ("target", 1.0), (0, INSULT): ("insult", 1.0),
                        ("target", INSULT): ("both", 1.0), ("insult", TARGET): ("both", 1.0)},
                       {"both": 1.5})
# A threat needs somebody it is aimed at, before or after it.
THREATENED = Transducer({(0, TARGET): ("target", 1.0), (0, THREAT): ("threat", 1.0),
                         ("target", THREAT): ("both", 1.0), ("threat", TARGET): ("both", 1.0)},
                        {"threat": 0.1, "both": 1.5})
GRAMMAR = reduce(compose, [NEGATED, REPORTED, ADDRESSED, THREATENED])
# Words between a negation and what it still denies.
REACH = 2


class Lexicon:
    """Classes and weights of words: known ones, and learned words (``word$``) and beginnings."""

    def __init__(self, stems: dict[str, float]) -> None:
        self.known = {w: c for c, words in KNOWN.items() for w in words.split()}
        self.stems = stems
        self.found: list[tuple[int, float]] = [(c, 0.0) for c in range(GAP + 1)]
        self.places: dict[tuple[int, float], int] = {}
        self.codes = BoundedCache(self.code, CACHED_WORDS)

    def code(self, token: str) -> int:
        """The class of a token, or above ``GAP`` the place of its class and weight in ``found``."""
        if not token.isalpha():
            return QUOTE if token in QUOTES else END
        keys = [token + "$", *(token[:n] for n in reversed(STEM_LENGTHS) if n <= len(token))]
        weight = next((self.stems[k] for k in keys if k in self.stems), None)
        known = self.known.get(token, OTHER)
        if weight is None and known not in (INSULT, THREAT):
            return known
        entry = THREAT if known == THREAT else INSULT, weight or KNOWN_WEIGHT
        if entry not in self.places:
            self.places[entry] = len(self.found)
            self.found.append(entry)
        return self.places[entry]


def clause_scores(text: str, lexicon: Lexicon) -> tuple[list[float], float, int, int]:
    """Scores of the matched clauses, and of each matched word once; words, and distinct ones."""
    tokens = TOKENS.findall(text.lower())
    codes = np.fromiter(map(lexicon.codes.__getitem__, tokens), np.int64, len(tokens))
    words = int(((codes != END) & (codes != QUOTE)).sum())
    scores, single = [], {}
    if not (codes > GAP).any():
        return scores, 0.0, words, len(set(tokens))
    state, total, last = GRAMMAR.start, 0.0, 0
    marked = np.flatnonzero(codes)
    for at, code in zip([*marked.tolist(), len(tokens)], [*codes[marked].tolist(), END]):
        if code == END:
            if total:
                scores.append(total * GRAMMAR.finals[state])
            state, total = GRAMMAR.start, 0.0
            continue
        if at - last > REACH:
            state = GRAMMAR.arcs[state, GAP][0]
        symbol, weight = lexicon.found[code]
        state, factor = GRAMMAR.arcs[state, symbol]
        if weight:
            total += weight * factor
            single[tokens[at]] = max(single.get(tokens[at], 0.0), weight * factor)
        if symbol == NEGATION:
            last = at
    return scores, sum(single.values()), words, len(set(tokens))


def features(text: str, lexicon: Lexicon) -> list[float]:
    """What the probability depends on: matched clauses and words, their density, and the length."""
    scores, single, words, distinct = clause_scores(text, lexicon)
    return [np.log1p(sum(scores)), np.log1p(single), 10 * single / (distinct + 10),
            np.log1p(words) / 5, 1.0]


# Weights of the features without any labels, towards which learned ones are drawn.
UNTAUGHT = np.array([1.0, 1.0, 1.0, -1.0, -3.0])


@dataclass(frozen=True)
class ToxicityModel:
    stems: dict[str, float]
    weights: np.ndarray

    def scorer(self) -> Callable[[str], float]:
        """A function that gives the probability that a text is toxic."""
        lexicon = Lexicon(self.stems)

        def score(text: str) -> float:
            odds = float(np.dot(features(text, lexicon), self.weights))
            return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

        return score


def stem_counts(sample: DataFrame) -> DataFrame:
    """For each stem of ``text, label``: how many texts and distinct words of each label have it.

    The stem "" stands for all words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict = defaultdict(lambda: [0, 0])

        def handed_over() -> pa.RecordBatch:
            keys, values = list(counts), list(counts.values())
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()),
                 pa.array([v[0] for v in values], pa.int64()), pa.array([v[1] for v in values], pa.int64())],
                ["stem", "label", "texts", "words"])

        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                own: defaultdict = defaultdict(int)
                for word in {w for w in TOKENS.findall(text.lower()) if w.isalpha()}:
                    own[""] += 1
                    own[word + "$"] += 1
                    for n in STEM_LENGTHS:
                        if n <= len(word):
                            own[word[:n]] += 1
                for stem, n in own.items():
                    pair = counts[stem, label]
                    pair[0] += 1
                    pair[1] += n
                if len(counts) > STEMS_AT_ONCE:
                    yield handed_over()
        yield handed_over()

    return sample.select("text", "label").mapInArrow(
        run, "stem string, label int, texts long, words long").groupBy("stem").agg(*[
            F.sum(F.when(F.col("label") == y, F.col(c)).otherwise(0)).alias(f"{c}{y}")
            for c in ("texts", "words") for y in (0, 1)])


def typical_stems(counts: DataFrame, toxic: int) -> dict[str, float]:
    """Weights, log ratios of word shares, of the stems that mark toxic texts.

    Of a stem and its beginnings only the most significant one is taken.
    """
    whole = counts.where("stem = ''").first()
    if whole is None or not whole["words0"] or not whole["words1"]:
        return {}
    n0, n1 = whole["words0"], whole["words1"]
    both = F.col("words0") + F.col("words1")
    ratio = F.log((F.col("words1") + 0.5) / n1) - F.log((F.col("words0") + 0.5) / n0)
    deviations = (F.col("words1") - both * n1 / (n0 + n1)) / F.sqrt((both + 1) * n1 * n0 / (n0 + n1) ** 2)
    rows = counts.where(F.col("stem") != "").where(
        F.col("texts1") >= max(MIN_TEXTS, MIN_SHARE * toxic)).select(
        "stem", ratio.alias("ratio"), deviations.alias("deviations")).where(
        (F.col("ratio") > MIN_LOG_RATIO) & (F.col("deviations") > MIN_DEVIATIONS)).orderBy(
        F.desc("deviations"), F.desc(F.length("stem")), "stem").limit(MAX_STEMS).collect()
    chosen: dict[str, float] = {}
    beginnings: set[str] = set()
    for stem, weight, _ in rows:
        shorter = [stem[:n] for n in range(1, len(stem))]
        if stem not in beginnings and not any(s in chosen for s in shorter):
            chosen[stem] = weight
            beginnings.update(shorter)
    return chosen


def fit(x: np.ndarray, y: np.ndarray, strength: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method, drawn towards ``UNTAUGHT``."""
    weights = UNTAUGHT.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + strength * (weights - UNTAUGHT)
        bend = (x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights = weights - step * min(1.0, 3 / (np.abs(step).max() + 1e-9))
    return weights


def learn(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled texts of each class, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``toxic`` 0 or 1; null labels are left out, and of several
    labels the higher one counts. Copies of a text count once. Without labels the known
    words alone decide.
    """
    marked = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label"))
    totals = dict(marked.groupBy("label").count().collect())
    chosen = [marked.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for k in (0, 1)]
    sample = texts_of(docs).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").groupBy(
        F.md5(F.col("text").cast("binary")).alias("digest")).agg(
        F.first("text").alias("text"), F.max("label").alias("label")).checkpoint(eager=True)
    sizes = dict(sample.groupBy("label").count().collect())
    stems = typical_stems(stem_counts(sample), sizes.get(1, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(stems)
        for batch in batches:
            found = [features(t, lexicon) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.float64())), batch.column(2)],
                ["digest", "features", "label"])

    rows = sample.mapInArrow(run, "digest string, features array<double>, label int").toArrow().sort_by("digest")
    if not len(rows):
        return ToxicityModel(stems, UNTAUGHT)
    weights = fit(np.array(rows["features"].to_pylist()), rows["label"].to_numpy())
    # The sample holds the classes in other shares than the labels do.
    weights[-1] += np.log((totals.get(1, 0) + 1) / (totals.get(0, 0) + 1)) - np.log(
        (sizes.get(1, 0) + 1) / (sizes.get(0, 0) + 1))
    return ToxicityModel(stems, weights)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a whole text is toxic.

    A null text counts as empty, and rows without an id or with a repeated one are scored
    each. Nothing but the text enters the score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(scorer, batch.column(1).to_pylist()), pa.float64())],
                ["doc_id", "score"])

    return texts_of(docs).mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of a folder of tables, learned from two thirds of its labels."""
    docs = read_table(spark, folder, "documents")
    model = learn(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
