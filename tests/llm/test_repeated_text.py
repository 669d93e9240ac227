"""Repeated passages against a plain table of all strings."""

import random

import numpy as np

from newsloom.llm import repeated_text as R


def plain(rows, n=50):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - n + 1):
            first[data[p:p + n]] = min(i, first.get(data[p:p + n], i))
    out = {}
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * (len(data) + 1)
        for p in range(len(data) - n + 1):
            if first[data[p:p + n]] < i:
                gone[p:p + n] = [True] * n
        out[i] = (len(data), sum(gone), sum(b and not a for a, b in zip([False, *gone], gone)),
                  bytes(c for c, g in zip(data, gone) if not g))
    return out


def corpus(seed):
    # Made-up texts that share passages, some of them periodic.
    rnd = random.Random(seed)
    words = ["amber", "bolt", "crane", "dusk", "é", "fern", "gale", "\n", "hush", "iris"]
    passages = [" ".join(rnd.choice(words) for _ in range(rnd.randint(5, 60))) for _ in range(8)] + ["ab" * 200, "z" * 300]
    texts = [None, "", "z" * 49, "z" * 50, "z" * 51, "ab" * 30, "b" + "ab" * 40]
    for _ in range(60):
        parts = []
        for _ in range(rnd.randint(1, 5)):
            p = rnd.choice(passages)
            cut = rnd.randrange(len(p))
            parts += [p[:cut] if rnd.random() < 0.3 else p, " ".join(rnd.choice(words) for _ in range(rnd.randint(0, 25)))]
        texts.append(" ".join(parts))
    texts += texts[10:14]
    ids = rnd.sample(range(1000), len(texts))
    return list(zip(ids, texts))


def test_equals_plain_table(spark):
    for seed in (1, 2):
        rows = corpus(seed)
        docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, key string, id int")
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in R.without_repeats(docs).collect()}
        assert got == plain(rows)


def test_maximal_repeats_come_with_all_occurrences():
    texts = [b"0123456789abcdefghij-one", b"xx0123456789abcdefghij-two", b"yy0123456789abcdefghij", b"zzabcdefghijklmn"]
    text, start, length, first = R.maximal_repeats(texts, np.array([7, 5, 9, 1]), 10)
    found = {}
    for t, s, n, f in zip(text.tolist(), start.tolist(), length.tolist(), first.tolist()):
        found.setdefault((texts[t][s:s + n], f), set()).add((t, s))
    assert found == {(b"0123456789abcdefghij-", 5): {(0, 0), (1, 2)}, (b"0123456789abcdefghij", 5): {(0, 0), (1, 2), (2, 2)},
                     (b"abcdefghij", 1): {(0, 10), (1, 12), (2, 12), (3, 2)}}


def test_null_ids_and_empty_table(spark):
    text = "a passage that is made up and long enough to be found again elsewhere"
    assert [len(x) for x in R.maximal_repeats([text[:50].encode()], np.array([1]), 50)] == [0, 0, 0, 0]
    docs = spark.createDataFrame([(None, text), (4, text), (6, text)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in R.without_repeats(docs).collect()} == {None: 0, 4: 0, 6: len(text)}
    assert R.without_repeats(docs.limit(0)).collect() == []


def test_common_phrase_with_many_continuations_is_spread(spark):
    # Made-up texts: all share one phrase, and pairs of them the words around it.
    rnd = random.Random(5)
    phrase = "a phrase of more than fifty bytes that all documents share"
    around = ["".join(rnd.choice("abcdefgh ") for _ in range(80)) for _ in range(15_000)]
    rows = [(i, f"{a[:40]}{phrase}{a[40:]}") for i, a in enumerate(around + around[:3000])]
    docs = spark.createDataFrame(rows, "id long, text string").repartition(8)
    texts = docs.select(*R.versions("id", "text"))
    most = R.dealt_strips(texts, R.marked_strips(texts, 50)).groupBy("key").count().agg({"count": "max"}).first()[0]
    assert most < 3000
    got = {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in R.without_repeats(docs, "id").collect()}
    assert got == plain(rows)


def test_different_texts_under_one_id_lose_their_own_repeats(spark):
    shared, own = "a made-up passage that two documents share, of some length. ", "words that stand nowhere else, in one text only, and must stay there"
    docs = spark.createDataFrame([(1, shared), (2, shared), (2, own), (2, own)], "doc_id int, text string")
    got = R.without_repeats(docs)
    assert got.schema["doc_id"].dataType.simpleString() == "int"
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in got.collect()) == [(1, shared), (2, ""), (2, own), (2, own)]


def test_places_of_strips_are_gone_before_texts_travel(spark):
    passage = "the same made-up passage, long enough to be found in either of them"
    docs = spark.createDataFrame([(1, f"one: {passage}"), (2, f"two: {passage}")], "doc_id long, text string")
    spans = R.repeated_spans(docs)
    assert "Exchange" not in spans._jdf.queryExecution().executedPlan().toString()
    assert [(r.id, R.merged([tuple(s) for s in r.spans])) for r in spans.collect()] == [(2, [(3, 5 + len(passage))])]
