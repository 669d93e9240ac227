"""Nearest labelled examples against a comparison with every example, and held-out accuracy."""

import random
from collections import Counter

import numpy as np

from newsloom.llm import toxicity as T


def corpus(n, seed):
    # Made-up rows: some rude words mark the label, the rest is filler.
    rnd = random.Random(seed)
    filler, rude = [f"w{i}" for i in range(60)], ["blast", "drat", "bother", "phooey", "rats"]
    rows = []
    for i in range(n):
        toxic = int(rnd.random() < 0.2)
        words = [rnd.choice(filler) for _ in range(rnd.randint(3, 80))]
        words += [rnd.choice(rude) for _ in range(rnd.randint(1, 4) if toxic else int(rnd.random() < 0.02))]
        rnd.shuffle(words)
        rows.append((i, " ".join(words).capitalize(), toxic))
    return rows


def test_nearest_equal_comparison_with_all():
    index = T.LabelledIndex([T.Example(*r) for r in corpus(900, 1)], neighbours=7, least=1.0)
    assert len(index.words) > 15
    dense = np.zeros((len(index.examples), len(index.words)))
    for row, example in zip(dense, index.examples):
        words, weights = index.vector(Counter(T.WORD.findall(example.text.lower())))
        row[words] = weights
    for _, text, _ in corpus(200, 2):
        words, weights = index.vector(Counter(T.WORD.findall(text.lower())))
        cosines = dense[:, words] @ weights
        want = sorted(((-round(c, 12), i) for i, c in enumerate(cosines.tolist()) if c > 0))[:7]
        got = index.nearest(words, weights) if len(words) else []
        np.testing.assert_allclose([c for c, _ in got], [-c for c, _ in want], atol=1e-9)


def test_held_out_accuracy_and_odd_texts(spark):
    rows = corpus(1500, 3)
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(0, rows[0][2]), (None, 1), (5, None)], "doc_id long, toxic int")
    examples = T.labelled_examples(docs, labels.where("doc_id % 3 > 0"), sample_docs=600)
    assert len(examples) == 600 and all(e.id % 3 for e in examples)
    odd = spark.createDataFrame([(9000, None, 0.5), (9001, "", 0.5), (9002, "drat " * 50_000, 0.5)], docs.schema)
    more = docs.unionByName(odd)
    got = {r.doc_id: r.t for r in more.select("doc_id", T.toxicity("text", examples, docs).alias("t")).collect()}
    held_out = [(got[i].score >= 0.5) == bool(y) for i, _, y in rows if i % 3 == 0]
    assert np.mean(held_out) >= 0.95
    assert got[9000] == got[9001] and got[9000].score < 0.1 and got[9000].evidence == []
    assert got[9002].score > 0.5 and len(got[9002].evidence) == 15
    assert all(0 <= t.score <= 1 for t in got.values())
    assert T.labelled_examples(docs, labels.limit(0)) == []
    assert docs.limit(2).select(T.toxicity("text", [], docs).alias("t")).first().t.evidence == []
