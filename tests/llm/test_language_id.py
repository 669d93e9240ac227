"""Cross-parsing against a plain greedy version, and held-out accuracy on made-up languages."""

import math
import random

import numpy as np

from newsloom.llm import language_id as L


def plain_phrases(text: bytes, sample: bytes) -> int:
    count = 0
    for at in range(0, len(text), L.BLOCK):
        block, i = text[at:at + L.BLOCK], 0
        while i < len(block):
            n = 1
            while i + n < len(block) and block[i:i + n + 1] in sample:
                n += 1
            i, count = i + n, count + 1
    return count


def test_phrase_counts_equal_greedy_search():
    rnd = random.Random(1)
    samples = [bytes(rnd.choice(b"abc d") for _ in range(400)), b"aaaaaaa", "éà abc ßß".encode(), b"x"]
    texts = [bytes(rnd.choice(b"abcd e") for _ in range(n)) for n in (1, 2, 50, L.BLOCK, L.BLOCK + 1, 3 * L.BLOCK + 7)]
    texts += ["éééà".encode(), b"zzz", b"a" * 5000]
    got = L.entropies(texts, [L.PhraseCounter(s) for s in samples])
    want = [[plain_phrases(t, s) * math.log2(max(2, len(s))) / len(t) for s in samples] for t in texts]
    np.testing.assert_allclose(got, want)


def made_up(rnd, syllables, n):
    return " ".join("".join(rnd.choice(syllables) for _ in range(rnd.randint(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_odd_texts(spark):
    rnd = random.Random(2)
    tongues = {"aa": ["ka", "lo", "mi", "ter", "un"], "bb": ["ki", "la", "mo", "tir", "en"], "cc": ["šu", "že", "lo", "ar"]}
    rows = [(i, made_up(rnd, tongues[lang], rnd.randint(5, 300)), lang)
            for i, lang in enumerate(rnd.choice(sorted(tongues)) for _ in range(300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = L.language_samples(docs.where("doc_id % 2 = 0"), sample_docs=20, sample_chars=4000)
    assert sorted(samples) == ["aa", "bb", "cc"] and max(map(len, samples.values())) <= 4000
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 34 ?!", None), (1003, "语言", None),
           (1004, rows[0][1], None), (1004, rows[0][1], None)]
    more = docs.unionByName(spark.createDataFrame(odd, docs.schema)).withColumnRenamed("lang", "lang_pred")
    got = more.select("doc_id", "lang_pred", L.predict_language(more, samples).alias("p")).collect()
    held_out = [r for r in got if r.doc_id < 1000 and r.doc_id % 2]
    assert sum(r.lang_pred == r.p.lang_pred for r in held_out) >= 0.97 * len(held_out)
    assert {r.p.lang_pred for r in got if r.doc_id in (1000, 1001, 1002)} == {"und"}
    assert all(0 <= r.p.score <= 1 for r in got)
    assert {r.p.lang_pred for r in got if r.doc_id == 1004} == {rows[0][2]}
    assert more.limit(0).select(L.predict_language(more, samples)).collect() == []
    assert L.language_samples(docs.limit(0)) == {}
    assert docs.limit(3).select(L.predict_language(docs, {}).alias("p")).first().p.lang_pred == "und"
