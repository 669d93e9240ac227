"""Embedding groups against all cosines."""

import numpy as np

from newsloom.llm import embedding_dedup as E


def compare(spark, vectors, threshold=0.9):
    rows = [(i, v.tolist() if v is not None else None, "x") for i, v in enumerate(vectors)]
    got = {r.vec_id: r for r in E.embedding_groups(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string"), threshold=threshold).collect()}
    sound = [i for i, v in enumerate(vectors) if v is not None and np.isfinite(v).all() and v.any()]
    unit = np.array([vectors[i] for i in sound], dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= threshold
    np.fill_diagonal(close, False)
    links = dict(zip(sound, close.sum(axis=1)))
    return got, links


def test_clear_groups_are_exact(spark, monkeypatch):
    monkeypatch.setattr(E, "PART", 40)
    rnd = np.random.default_rng(3)
    vectors = [v for v in rnd.standard_normal((300, 48))]
    hub = rnd.standard_normal(48)
    vectors += [hub + 0.05 * rnd.standard_normal(48) for _ in range(130)]
    vectors += [vectors[5] * 3, vectors[5] * 3, vectors[5], np.zeros(48), np.full(48, np.nan), None,
                np.r_[np.inf, np.ones(47)]]
    got, links = compare(spark, vectors)
    assert len(got) == len(vectors)
    assert {i: r.n_links for i, r in got.items()} == {i: links.get(i, 0) for i in got}
    assert {got[i].component_id for i in range(300, 430)} == {300}
    assert {got[i].component_id for i in (5, 430, 431, 432)} == {5}
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_recall_at_the_threshold(spark):
    rnd = np.random.default_rng(4)
    base = rnd.standard_normal((600, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    noise = rnd.standard_normal((600, 64))
    noise -= (noise * base).sum(axis=1, keepdims=True) * base
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    # Pairs with cosines between 0.901 and 0.93, the hardest to find, and as many just below 0.9.
    angle = np.arccos(np.r_[rnd.uniform(0.901, 0.93, 300), rnd.uniform(0.87, 0.899, 300)])[:, None]
    got, links = compare(spark, [*base, *(np.cos(angle) * base + np.sin(angle) * noise)])
    assert all(r.n_links <= links[i] for i, r in got.items())
    assert sum(r.n_links for r in got.values()) >= 0.9 * sum(links.values()) > 0


def test_empty_table(spark):
    nothing = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert E.embedding_groups(nothing).collect() == []
