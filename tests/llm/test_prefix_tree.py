"""The tree of shared beginnings against a plain version. All chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from kerbstone.llm import prefix_tree


def plain_tree(chats):
    """One row per node of the beginnings of ``chats``, a sequence of (role, text) per conversation."""
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
        ends[turns].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[b] for b in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[b] for b in below)
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n],
                   saved[n], hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
                  for n, m in members.items())


def tree_rows(turns, conversations):
    nodes = prefix_tree.with_ends_digest(*prefix_tree.prefix_tree(turns, conversations))
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs,
                   r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in nodes.collect())


@pytest.fixture(scope="module")
def chats():
    """Conversations that branch everywhere, some far longer than a block, and several without turns."""
    rng = random.Random(3)
    chats = {c: () for c in (5, 900, 901)}
    for c in rng.sample(range(1, 800), 250):
        start = chats[rng.choice(list(chats))]
        start = start[:rng.randint(0, len(start))]
        chats[c] = start + tuple((rng.choice(["user", "assistant", ""]), rng.choice(["", "hm", "ok é"]))
                                 for _ in range(rng.choice([0, 1, 2, 3, 30])))
    return chats


@pytest.mark.parametrize("stretch", [prefix_tree.STRETCH_BLOCKS, 2])
def test_tree_equals_a_plain_version(spark, chats, monkeypatch, stretch):
    monkeypatch.setattr(prefix_tree, "STRETCH_BLOCKS", stretch)
    rows = [(c, t, *said, "other") for c, turns in chats.items() for t, said in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    named = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert tree_rows(turns, named) == plain_tree(chats)


def test_odd_rows(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None), (2, 4, "", "first"),
            (2, 9, "user", ""), (None, 0, "user", "nobody"), (3, 1, "user", "é" * 100_000),
            (4, 1, "user", "é" * 100_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    expected = {1: (("", "first"), ("user", ""), ("user", "")), 2: (("", "first"), ("user", "")),
                3: (("user", "é" * 100_000),), 4: (("user", "é" * 100_000),)}
    assert tree_rows(turns, turns) == plain_tree(expected)
    assert tree_rows(turns.where("false"), turns.where("false")) == []
    assert tree_rows(turns.where("false"), turns.where("conv_id = 2")) == plain_tree({2: ()})
