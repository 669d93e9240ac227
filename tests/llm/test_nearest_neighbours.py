"""Nearest neighbours against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from newsloom.llm import nearest_neighbours as N

SCHEMA = "vec_id long, embedding array<double>, score string"


def search(spark, rows, every=20, **options):
    table = spark.createDataFrame([(i, None if v is None else [float(x) for x in v], "x") for i, v in rows], SCHEMA)
    found = {}
    for r in N.nearest_neighbours(table, F.col("vec_id") % every == 0, **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return found


def brute_force(rows, every=20, k=20):
    sound = [(i, np.array(v, float)) for i, v in rows
             if i is not None and v is not None and np.isfinite(v).all() and np.any(v)]
    best = {}
    for q, query in sound:
        if q % every == 0:
            near = sorted({(-float((v * query).sum()), i) for i, v in sound if i != q and len(v) == len(query)})[:k]
            if near:
                best[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(near)]
    return best


def test_recall_with_groups_noise_and_long_vectors(spark, monkeypatch):
    monkeypatch.setattr(N, "SHARD", 300)
    monkeypatch.setattr(N, "QUERY_PART", 20)
    rnd = np.random.default_rng(5)
    centres = rnd.standard_normal((40, 32))
    rows = [(i, (centres[i % 40] + 0.3 * rnd.standard_normal(32)) * rnd.uniform(0.5, 2)) for i in range(2400)]
    rows += [(2400 + i, rnd.standard_normal(32)) for i in range(600)]
    got, best = search(spark, rows), brute_force(rows)
    assert got.keys() == best.keys()
    assert all([n for n, _, _ in near] == list(range(1, 21)) for near in got.values())
    assert all(near == sorted(near, key=lambda n: (-n[2], n[1])) for near in got.values())
    hits = sum(len({i for _, i, _ in got[q]} & {i for _, i, _ in best[q]}) for q in best)
    assert hits >= 0.9 * 20 * len(best)
    vectors = dict(rows)
    assert all(abs(s - vectors[q] @ vectors[i]) < 1e-9 for q, near in got.items() for _, i, s in near)


def test_copies_ties_and_odd_rows_are_exact(spark):
    rows = [(i, [1, 2, 0]) for i in range(60)]  # copies: ties go to the smaller id
    rows += [(100, [2, 1, 0]), (101, [0, 0, -1]), (101, [0, 0, -1]), (120, [3, 3]), (121, [1, 1]),
             (None, [9, 9, 9]), (140, None), (160, []), (180, [0, 0, 0]), (200, [np.nan, 1, 1]), (220, [np.inf, 1, 1])]
    got = search(spark, rows, recall=1.0)
    assert got == brute_force(rows)
    assert [i for _, i, _ in got[0]] == list(range(1, 21))
    assert got[120] == [(1, 121, 6.0)]


def test_empty_table_and_lone_vector(spark):
    assert search(spark, []) == {}
    assert search(spark, [(20, [1, 2])]) == {}
