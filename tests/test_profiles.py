"""Suggested spellings and stored profiles against plain Python."""

import random

import pytest

from kerbstone.operators import profiling, spelling

A_TO_Z = {ord(c): c.upper() for c in "abcdefghijklmnopqrstuvwxyz"}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def form(text):
    return text.strip(" ").translate(A_TO_Z)


def says_something(text):
    return text is not None and text != "NaN" and form(text) != ""


def plain_nearest(missing, known):
    for field, text, tickets in missing:
        options = [(distance(form(text), form(k)), k) for f, k in known
                   if f == field and says_something(k)] if says_something(text) else []
        for far, k in options:
            if far == min(options)[0]:
                yield field, text, tickets, k, far


@pytest.mark.parametrize("per_block", [1000, 7])
def test_suggestions_equal_all_distances(spark, monkeypatch, per_block):
    monkeypatch.setattr(spelling, "KNOWN_PER_BLOCK", per_block)
    rng = random.Random(5)

    def texts(n, longest):
        return {"".join(rng.choice("abABC\u00e9\U0001f600 ") for _ in range(rng.randint(0, longest))) for _ in range(n)}

    long = "abcdefgh" * 5
    odd = [None, "NaN", "", "  ", "nan", "\t", long, long + "X", long[1:] + "YZ"]
    missing = [(f, t, i) for f in ("make", "style", "unknown field")
               for i, t in enumerate([*odd, *texts(80, 9), "toyot ", "X" * 90])]
    known = [(f, t) for f in ("make", "style") for t in [*odd, *texts(40, 6), "TOYOT", "TOYOT ", long + "Q"]]
    got = spelling.nearest(spark.createDataFrame(missing, "field string, text string, tickets long"),
                           spark.createDataFrame(known, "field string, text string"))
    assert got.columns == ["field", "text", "tickets", "suggestion", "distance"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_nearest(missing, known))


def test_merged_profile_covers_all_batches(spark, tmp_path):
    rng = random.Random(3)
    columns = "number long, few string, many string, none string"
    batches = [[(i, rng.choice(["", "NaN", "a", None]), str(rng.randrange(30_000)), None)
                for i in range(start, start + 20_000)] for start in (0, 10_000)]
    batches.append([])
    rows = [r for b in batches for r in b]
    for order in ([0, 1, 2], [2, 1, 0]):
        earlier = None
        for step in order:
            path = str(tmp_path / f"{order[0]}-{step}")
            profiling.store_profile(spark.createDataFrame(batches[step], columns), path, earlier)
            earlier = path
        got = profiling.read_profile(spark, earlier).collect()
        assert [r.column_name for r in got] == ["number", "few", "many", "none"]
        for i, r in enumerate(got):
            values = [row[i] for row in rows]
            filled = [v for v in values if v is not None]
            assert (r.non_null, r.nulls, r.nan_text) == (len(filled), values.count(None), values.count("NaN"))
            assert abs(r.approx_distinct - len(set(filled))) <= 0.02 * len(set(filled))
