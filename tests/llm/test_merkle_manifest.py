"""The manifest against a plain recursive tree."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from newsloom.llm import jobs, merkle_manifest as M

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, pos string, node int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def prove(nodes):
    """Root of a list of nodes, and for each the digests beside its way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place - place % 8
            ways[i].append((nodes[run:place], nodes[place + 1:run + 8]))
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        at = [place // 8 for place in at]
    return nodes[0], ways


def plain_manifest(docs):
    groups = {}
    for doc in docs:
        leaf = h(*map(field, (doc[0], doc[3], doc[2], doc[4], doc[1])))
        groups.setdefault(doc[2], []).append((doc[0] is not None, doc[0] or 0, leaf))
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {name: prove([leaf for _, _, leaf in sorted(groups[name])]) for name in names}
    root, upper = prove([trees[name][0] for name in names])
    rows = []
    for name, above in zip(names, upper):
        for (known, doc_id, leaf), way in zip(sorted(groups[name]), trees[name][1]):
            siblings = [digest for before, after in way + above for digest in before + after]
            rows.append((doc_id if known else None, leaf, trees[name][0], root, h(*siblings)))
    return sorted(rows, key=repr)


def test_equals_a_plain_tree(spark):
    rnd = random.Random(3)
    langs = ["en"] * 20 + ["de", "fr", "", None, "é", "Z"]
    docs = [(i, rnd.choice(["Some Text", "lower", "", None, "Ünï"]) , rnd.choice(langs), rnd.choice(["a", None]), i % 7,
             "x", 1) for i in rnd.sample(range(-50, 2000), 700)]
    docs += [(5000, "only one", "xx", None, None, None, None), (None, "no id", "en", "s", 1, None, None)]
    docs += [(9000, "Twice", "en", "s", 1, None, None)] * 2
    table = spark.createDataFrame(docs, SCHEMA).repartition(5)
    found = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = jobs.verified_manifest(table.withColumn("found_text", found)).collect()
    assert sorted([tuple(r)[:5] for r in got], key=repr) == plain_manifest(docs)
    texts = {d[0]: d[1] for d in docs}
    for r in got:
        text = texts[r.doc_id]
        changed = r.doc_id is not None and r.doc_id % 3 == 0 and text is not None and text.lower() != text
        assert r.verified is not changed and (r.folded_root == r.root) is r.verified


def test_lone_rows_and_empty_table(spark):
    one = spark.createDataFrame([(1, None, None, None, None, None, None)], SCHEMA)
    row = M.manifest(one, ["doc_id", "text"]).first()
    assert row.leaf == row.subroot == row.root == h("1:1", "-") and row.siblings == []
    assert M.manifest(one.limit(0), ["doc_id", "text"]).collect() == []
    many = spark.createDataFrame([(i, "t", str(i), None, None, None, None) for i in range(70)], SCHEMA)
    assert {len(r.siblings) for r in M.manifest(many, ["doc_id"]).collect()} == {3}
