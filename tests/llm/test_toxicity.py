"""The toxicity grammar and classifier. All insults and threats here are made up for the tests."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbstone.llm import toxicity
from kerbstone.llm.toxicity import GRAMMAR, INSULT, QUOTE, THREAT

PARTS = [toxicity.NEGATED, toxicity.REPORTED, toxicity.ADDRESSED, toxicity.THREATENED]


def test_composed_machine_weighs_clauses_as_its_parts_do():
    for symbols in product(range(QUOTE, THREAT + 1), repeat=4):
        state, factors = GRAMMAR.start, []
        for symbol in symbols:
            state, factor = GRAMMAR.arcs[state, symbol]
            factors.append(factor)
        final, expected = 1.0, np.ones(len(symbols))
        for part in PARTS:
            own = part.start
            for i, symbol in enumerate(symbols):
                own, factor = part.step(own, symbol)
                expected[i] *= factor
            final *= part.finals.get(own, 1.0)
        assert np.allclose(factors, expected) and np.isclose(GRAMMAR.finals[state], final)


def clause(text, stems=None):
    scores, *_ = toxicity.clause_scores(text, toxicity.Lexicon(stems or {}))
    return scores


def test_grammar_tells_who_says_what_to_whom():
    plain, = clause("What a moron")
    assert clause("You are a moron")[0] > plain
    assert clause("You are not a moron")[0] < plain
    assert clause("They said moron")[0] < clause("They are a moron")[0]
    assert clause("A film about how to kill time")[0] < clause("I will kill you")[0]
    assert clause("Not here, but over there sits a moron")[0] == plain
    assert clause("A moron. A moron\nNothing else!") == [plain, plain]
    assert clause("") == clause("A kind word to you") == []
    assert clause("zorgling", {"zorg": 2.0}) == [2.0] and clause("zorg", {"zorg$": 2.0}) == [2.0]


@pytest.fixture(scope="module")
def taught(spark):
    """Clean and toxic texts; the toxic ones hold words that begin with 'zorgl' in any case."""
    rng = np.random.default_rng(4)
    words = [a + b + c for a, b, c in product(["ba", "lu", "mi"], ["ren", "tos", "va"], ["", "lo", "ki"])]
    rows = []
    for i in range(600):
        text = rng.choice(words, rng.integers(20, 60)).tolist()
        if i % 4 == 0:
            for at in rng.choice(len(text), 5, replace=False):
                text[at] = str(rng.choice(["Zorgla", "zorglum!", "ZORGLIX"]))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return df.select("doc_id", "text"), df.select("doc_id", "toxic")


def test_learned_words_mark_held_out_texts(taught):
    docs, labels = taught
    model = toxicity.learn(docs, labels.where("doc_id < 400"))
    assert set(model.stems) == {"zorgl"}
    wrong = toxicity.score(docs, model).join(labels, "doc_id").where("doc_id >= 400").where(
        (F.col("score") >= 0.7) != (F.col("toxic") == 1))
    assert wrong.count() == 0


def test_odd_rows_and_missing_labels(spark, taught):
    _, labels = taught
    rows = [(1, None), (2, ""), (None, "You pathetic worthless moron"), (3, "x"), (3, "x"),
            (4, "fine words " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("other"))
    model = toxicity.learn(docs, labels.where("false"))
    got = toxicity.score(docs, model).collect()
    assert sorted((r["doc_id"] or 0, r["score"] >= 0.7) for r in got) == [
        (0, True), (1, False), (2, False), (3, False), (3, False), (4, False)]
    assert toxicity.score(docs.where("false"), model).count() == 0
    only = toxicity.learn(docs, spark.createDataFrame([(1, 1), (2, None)], "doc_id long, toxic int"))
    assert np.isfinite(only.weights).all()
