"""Corpus operators on small made-up rows, against plain versions of the same rules."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kerbstone.llm import (
    chat,
    embeddings,
    language_model,
    packing,
    personal_data,
    pieces,
    quality,
    simhash,
    sketches,
    warc,
)

LONG = "word " * 5000
# Made-up texts; the last two rows repeat an id, and the extra columns clash with names used inside.
TEXTS = [(1, "The cat sat on the mat today", 0), (2, None, 1), (3, "", 2), (4, LONG, 3),
         (5, "The cat sat on the mat today", 4), (6, "Straße, Éa 日本 😀!!", 5), (7, "x", 6), (7, "x", 6)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string, length int").withColumn(
        "component", F.lit("other"))


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing_places_all_ids_without_gaps(docs, nothing):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = packing.pack(packing.tokenized_pieces(
        docs, tokenizer("word_bpe_49k.json"), keep_ids=True)).toPandas()
    got = sorted((d, [int(i) for ids in g.sort_values("piece")["ids"] for i in ids])
                 for d, g in rows[rows.doc_id < 7].groupby("doc_id"))
    assert got == [(d, [*plain.encode(t or "", add_special_tokens=False).ids, 0])
                   for d, t, _ in TEXTS if d < 7]
    for _, g in rows.sort_values("offset").groupby("sequence_id"):
        assert list(g["offset"]) == list(g["length"].cumsum() - g["length"])
        assert g["length"].sum() <= 2048
    assert packing.pack_documents(nothing).count() == 0


def test_word_ids_equal_the_tokenizer():
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    plain, words = Tokenizer.from_file(path), packing.WordIds(path)
    # Made-up texts with control characters and the tokenizer's own marks.
    for text in ("one\x1ctwo", " a\x1d \x1e b\x1f\n", "\x1c", "one\x85two\xa0three\u2003four",
                 "end<|endoftext|>Start", "a <|startoftext|> b\x1cc", "<|ENDOFTEXT|> <|endof text|>"):
        assert np.frombuffer(words.ids(text), "<u4").tolist() == plain.encode(
            text, add_special_tokens=False).ids


def test_packing_plan_equals_best_fit_decreasing_one_by_one():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = rng.integers(1, 31, rng.integers(1, 80)).tolist()
        free = []
        for n in sorted(lengths, reverse=True):
            fitting = [i for i, f in enumerate(free) if f >= n]
            i = min(fitting, key=lambda j: free[j]) if fitting else len(free)
            free[i:i + 1] = [(free[i] if fitting else 30) - n]
        counts = {n: lengths.count(n) for n in lengths}
        runs = packing.plan_runs(counts, 30)
        used = set()
        for k, (n, first, per, sequence, _) in enumerate(runs):
            same = k + 1 < len(runs) and runs[k + 1][0] == n
            last = runs[k + 1][1] if same else counts[n]
            used |= set(range(sequence, sequence + (last - first) // per))
        assert len(used) == len(free)


def test_pieces_equal_the_library(docs, nothing):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=path)
    got = pieces.decode(pieces.encode(docs, path), path).collect()
    want = [(d, plain.encode(t or ""), plain.decode(plain.encode(t or ""))) for d, t, _ in TEXTS]
    assert sorted((r.doc_id, r.ids, r.decoded) for r in got) == sorted(want)
    model = pieces.PieceModel(path)
    for text in ("  two  spaces ", "\n\n a", "▁x▁", "a" * 500, "\x00\t", "<s> </s>"):
        assert np.frombuffer(model.encode(text), "<i4").tolist() == plain.encode(text)
    assert pieces.encode(nothing, path).count() == 0


def test_simhash_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**63, 40)
    bits = np.unique([int(c) ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 5), False))
                      for c in centres for _ in range(8)])
    frame = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bits)], "id long, bits long")
    found = {r.node: r.component for r in simhash.components(simhash.links(frame)).collect()}
    a, b = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= 3)
    want = simhash.local_components(len(bits), a, b)
    assert [found.get(i, i) for i in range(len(bits))] == want.tolist()


def test_near_copies_of_odd_rows(docs, nothing):
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 4, 5: 1, 6: 6, 7: 7}
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_row_of_each_group_of_near_copies_stays(spark, nothing):
    # Made-up texts: a group with and one without ids, a repeated row, and single rows.
    rows = [(None, "the cat sat"), (8, "the cat sat"), (5, "the cat sat"), (5, "the cat sat"),
            (None, "a dog ran off"), (None, "a dog ran off"), (None, "no copy of this"), (5, "another one")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, frame, "").collect()]
    assert sorted(got, key=str) == sorted([rows[2], rows[4], rows[6], rows[7]], key=str)
    assert corpus_pipeline.drop_near_copies(spark, nothing, "").count() == 0


def test_fingerprint_likeness(docs):
    half = " ".join(f"w{i}" for i in range(2000))
    frame = docs.limit(1).select(F.lit(half).alias("a"), F.lit(half + " " + half.upper()[::-1]).alias("b"))
    marked = sketches.add_fingerprints(frame, {"a": "x", "b": "y"})
    assert marked.select(sketches.likeness("x", "y")).first()[0] > 0.95
    assert sketches.fingerprint("") == "" and sketches.fingerprint("A b") == sketches.fingerprint("a  B")


def test_fingerprints_of_texts_too_short_to_compare(docs):
    short = [t for t in (f"made up text {i}" for i in range(40)) if sketches.fingerprint(t).startswith("~")]
    assert 20 < len(short) < 40 and len(set(map(sketches.fingerprint, short))) == len(short)
    long = " ".join(short)
    frame = docs.limit(1).select(F.lit(short[0]).alias("a"), F.lit(long).alias("b"), F.lit(short[0]).alias("c"))
    marked = sketches.add_fingerprints(frame, {"a": "x", "b": "y", "c": "z"})
    assert tuple(marked.select(sketches.likeness("x", "y"), sketches.likeness("x", "z")).first()) == (0, 1)
    # Hashes of both texts together are those of all their shingles.
    one, two = (" ".join(f"{k}{i}" for i in range(99)) for k in "ab")
    kept = [set(sketches.fingerprint(t).split()) for t in (one, two, one + " " + two)]
    bridge = " ".join([*one.split()[-4:], *two.split()[:4]])
    extra = set() if sketches.fingerprint(bridge).startswith("~") else set(sketches.fingerprint(bridge).split())
    assert kept[0] | kept[1] | extra == kept[2]


def test_quality_learns_from_labels_alone(spark, nothing):
    rows = [(i, ("plain words of prose " if i % 2 else "### $$$ !! ") * (1 + i % 5)) for i in range(60)]
    texts = spark.createDataFrame([*rows, (60, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)] + [(31, None)],
                                   "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score(texts, quality.learn(texts, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(30, 60))
    assert 0 <= scores[60] <= 1
    assert quality.score(nothing, quality.learn(nothing, labels.where("false"))).count() == 0


def test_language_model_counts_and_order(spark, nothing):
    told = [(i, "the cat sat on the mat", True) for i in range(20)] + [
        (20, "the cat sat", False), (21, "mat sat cat", False), (22, None, False)]
    got = {r.doc_id: r for r in language_model.score(
        spark.createDataFrame(told, "doc_id long, text string, learn boolean")).collect()}
    assert (got[20].n_tokens, got[20].n_known, got[20].train_tokens) == (4, 4, 140)
    assert got[20].score > got[21].score and got[22].n_tokens == 1
    base = np.log10(np.array([41, 21, 21, 21]) / (140 + 6 + 1)).sum()
    assert got[20].base_score == pytest.approx(base)
    assert language_model.score(nothing.withColumn("learn", F.lit(True))).count() == 0


def test_language_model_scores_rows_without_ids(spark):
    big = (1 << 60) + 1
    told = [(None, "one two", True), (big, "one two", None), (big, "one two", None)]
    got = language_model.score(spark.createDataFrame(told, "doc_id long, text string, learn boolean")).collect()
    assert sorted(str(r.doc_id) for r in got) == [str(big), str(big), "None"]
    assert len({r.score for r in got}) == 1


def test_language_model_tells_seldom_words_apart(spark):
    # Made-up words: each pair makes up less than a thousandth of the corpus.
    told = [(i, f"a{i % 700} b{i % 700} c{i % 7}", True) for i in range(2100)] + [
        (3000, "a5 b5 c5", False), (3001, "a5 b6 c6", False)]
    got = {r.doc_id: r.score for r in language_model.score(
        spark.createDataFrame(told, "doc_id long, text string, learn boolean")).collect()}
    assert got[3000] > got[3001] + 1


def test_language_model_equals_plain_suffix_tree(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{w}" for w in rng.zipf(1.6, rng.integers(0, 9)) if w < 99) for _ in range(150)]
    frame = spark.createDataFrame([(i, t, i % 5 > 0) for i, t in enumerate(texts)],
                                  "doc_id long, text string, learn boolean")
    words = Counter(w for i, t in enumerate(texts) if i % 5 for w in t.split())
    rare = sum(n == 1 for n in words.values())
    coded = [["<>", *(w if words[w] > 1 else "?" for w in t.split()), "<>"] for t in texts]
    tree = defaultdict(Counter)
    for i, c in enumerate(coded):
        for k in range(1, len(c)) if i % 5 else ():
            for size in range(min(k, language_model.CONTEXT_SYMBOLS) + 1):
                tree[tuple(c[k - size:k])][c[k]] += 1

    def share(context, symbol):
        return tree[context][symbol] / tree[context].total()

    kept = {c for c in list(tree) if not c or sum(
        share(c, s) * np.log(share(c, s) / share(c[1:], s)) for s in tree[c]) >= 0.01}
    want = {}
    for i, c in enumerate(coded):
        want[i] = sum(np.log10((words[w] + 1) / (2 * rare + 1)) for w in texts[i].split() if words[w] < 2)
        for k in range(1, len(c)):
            p = 1 / (2 + sum(n > 1 for n in words.values()))
            for context in (tuple(c[k - size:k]) for size in range(min(k, language_model.CONTEXT_SYMBOLS) + 1)):
                if context in kept:
                    n = tree[context]
                    p = (n[c[k]] + len(n) * p) / (n.total() + len(n))
            want[i] += np.log10(p)
    # Small cells spread the contexts of frequent words over several of them.
    for cell_tokens in (10**6, 40):
        got = {r.doc_id: r.score for r in language_model.score(frame, cell_tokens).collect()}
        assert got == pytest.approx(want)


def test_personal_data_spans_and_mask(docs, nothing):
    # Invented contact data.
    text = "mail a.b@example.com ip 10.0.0.1 or 300.1.1.1 card 4111 1111 1111 1111 tel +1 (988) 555-2485."
    found = personal_data.well_formed(text)
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("email", "a.b@example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (988) 555-2485")]
    for hard in ("9" * 50000, "a@" * 20000, "1." * 20000):
        personal_data.well_formed(hard)
    some = docs.withColumn("text", F.when(F.col("doc_id") == 1, F.lit(text)).otherwise(F.col("text")))
    model = personal_data.learn(some)
    masked = {r.doc_id: r.text for r in personal_data.mask(some, model).collect()}
    assert masked[1] == "mail <email> ip <ip> or 300.1.1.1 card <card> tel <phone>."
    assert masked[2] is None and masked[4] == LONG
    assert personal_data.find(nothing, personal_data.learn(nothing)).count() == 0


def test_votes_decide_about_loose_personal_data(spark):
    # Invented contact data; half of it is well-formed, so that the labelers have something to agree on.
    rng = np.random.default_rng(8)

    def card(right):
        digits = "4" + "".join(map(str, rng.integers(0, 10, 14)))
        last = next(d for d in range(10) if personal_data.luhn(f"{digits}{d}"))
        digits += str(last if right else (last + 5) % 10)
        return [digits[i:i + 4] for i in range(0, 16, 4)]

    good, bad = [], []
    for i in range(150):
        ip = [str(n) for n in rng.integers(1, 224, 4)]
        phone = f"2{i % 8}5", "467", f"{1000 + i}"
        good += ["card " + " ".join(card(True)), "card " + "/".join(card(True)), "host " + ".".join(ip),
                 "host " + "[.]".join(ip), f"mail ann{i}@example.org", f"mail {'ann' * 40}{i} (at) example (dot) org",
                 "call +1 " + "-".join(phone), "call (" + ") ".join([phone[0], "-".join(phone[1:])])]
        bad += ["item " + "/".join(["9" + c[1:] for c in card(False)]), "version " + "[.]".join(["0", "999", "300", "1"]),
                f"order 0{i % 9}1-067.{1000 + i}", f"page=look at page{i} dot nothing"]
    texts = [f"{t} and more" for t in good + bad]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.mask(docs, personal_data.learn(docs)).collect()
    hidden = [r.text for r in sorted(found, key=lambda r: r.doc_id)]
    kinds = ["card", "card", "host", "host", "mail", "mail", "call", "call"]
    names = {"card": "<card>", "host": "<ip>", "mail": "<email>", "call": "<phone>"}
    assert hidden[:len(good)] == [f"{kinds[i % 8]} {names[kinds[i % 8]]} and more" for i in range(len(good))]
    assert hidden[len(good):] == texts[len(good):]


def test_archives_round_trip(spark):
    from kerbstone import session

    body = "é" * 800
    pages = spark.createDataFrame(
        [(1, "http://a/ b", body), (9, None, body), (4, "u", body), (5, "u", "short"), (6, "u", "short"),
         (7, "u", None)], "page_id long, url string, html string")
    names = []
    for _ in range(2):
        folder = session.work_dir(spark, "archive-test")
        names.append(sorted(warc.write_archives(pages, folder, 1000, 500).collect()))
        rows = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert names[0] == names[1] and len(names[0]) > 1
    assert {k: r.refers_to for k, r in rows.items()} == {1: 9, 4: 9, 9: None, 5: None, 6: None, 7: None}
    assert rows[1].payload_bytes == 1600 and rows[9].payload.decode() == body
    assert rows[1].payload_digest == hashlib.sha1(body.encode()).hexdigest()


def test_archive_shards_are_even_and_files_roll(spark):
    from kerbstone import session

    # Made-up pages of random text, which compresses by about half, and one far page number.
    rng = np.random.default_rng(6)
    pages = spark.createDataFrame(
        [(i if i else 1 << 60, "u", rng.bytes(3000).hex()) for i in range(400)],
        "page_id long, url string, html string")
    shard = 400 * 6500 // 8
    folder = session.work_dir(spark, "archive-test")
    files = warc.write_archives(pages, folder, shard, shard * warc.FILE_BYTES // warc.SHARD_BYTES).collect()
    shards = Counter()
    for f in files:
        shards[f.file.split("-")[1]] += f.records
    assert len(shards) == 8 and max(shards.values()) <= 51 and len(files) >= 3 * len(shards)
    got = warc.read_archives(spark, folder).select("page_id").collect()
    assert sorted(r[0] for r in got) == [*range(1, 400), 1 << 60]
    with pytest.raises(ValueError):
        warc.write_archives(pages.union(pages.limit(1).withColumn("page_id", F.lit(None))), folder + "-null")
    empty = session.work_dir(spark, "archive-test")
    assert warc.write_archives(pages.where("false"), empty).agg(F.sum("records")).first()[0] in (None, 0)
    assert warc.read_archives(spark, empty).count() == 0


def test_chat_parts_and_reversible_turns(spark):
    # Invented turns; the second imitates the template's own marks.
    fields = ",".join(f"{k}:{t}" for k, t in chat.PART_FIELDS.items())
    image = ("image", None, "u", 28, 30, None, None)
    rows = [(1, 0, "user", [("text", "see #1", None, None, None, None, None), image]),
            (1, 1, "assistant", [("text", "\\</turn>###x###<|image:9|>", None, None, None, None, None)]),
            (2, None, None, None)]
    chats = chat.format_chats(spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, parts array<struct<{fields}>>"))
    got = {r.conv_id: r for r in chats.withColumns({
        "turns": chat.read_turns(F.col("formatted")),
        "masked": chat.masked_text(F.col("formatted"), F.col("loss_mask"))}).collect()}
    assert [tuple(t) for t in got[1].turns] == [
        ("user", "see #1<|image:1|>"), ("assistant", rows[1][3][0][1])]
    assert got[1].masked == rows[1][3][0][1] and got[1].attachments[0].tokens == 6
    assert [tuple(t) for t in got[2].turns] == [("", "")]


def test_marks_split_over_parts_and_odd_chats(spark, nothing):
    # Invented turns whose parts form the template's marks only side by side.
    fields = ",".join(f"{k}:{t}" for k, t in chat.PART_FIELDS.items())
    pieces_ = ["</tu", "rn>", "#", "##", "<", "|image:1|", ">", "\\", "</turn>"]
    rows = [(1, 0, "user", [("text", p, None, None, None, None, None) for p in pieces_])]
    chats = chat.format_chats(spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, parts array<struct<{fields}>>"))
    got = chats.select(chat.read_turns(F.col("formatted"))).first()[0]
    assert [tuple(t) for t in got] == [("user", "".join(pieces_))]
    told = [(1, 1, "user", "x"), (1, 1, "user", "x"), (2, 0, "assistant", LONG), (3, None, None, None)]
    turns = spark.createDataFrame(told, "conv_id long, turn long, role string, text string").withColumn(
        "parts", F.lit("other"))
    got = {r.conv_id: r for r in chat.chat_digests(turns).collect()}
    assert {c: (r.n_turns, r.loss_chars) for c, r in got.items()} == {1: (2, 0), 2: (1, len(LONG)), 3: (1, 0)}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\nx\nuser\nx\n").hexdigest()
    assert chat.chat_digests(turns.where("false")).count() == 0


def test_embedding_rows_with_repeated_or_missing_ids(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [0.01, 1.0], 0), (None, [1.0, 0.01], 0),
            (None, [-1.0, 0.0], 0), (4, [-1.0, 0.01], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn(
        "component", F.lit("other"))
    got = sorted((tuple(r) for r in embeddings.near_duplicates(frame).collect()), key=str)
    assert got == sorted([(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 1, 1, False),
                          (None, 0, None, False), (4, 0, 4, True)], key=str)
    assert embeddings.near_duplicates(frame.where("false")).count() == 0


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = np.repeat(rng.normal(size=(30, 16)), 6, axis=0)
    x = (base + rng.normal(size=base.shape) * 0.12).astype(np.float32)
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(x)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, x[0].tolist(), None)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r.n_links for r in embeddings.near_duplicates(frame).collect()}
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    label = np.arange(len(x)) % 2
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    want = near.sum(1) - 1
    assert sum(got[i] for i in range(len(x))) >= 0.9 * want.sum() > 0
    assert all(got[i] <= want[i] for i in range(len(x))) and all(got[i] == 0 for i, *_ in odd)
