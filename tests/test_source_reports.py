"""Link variants, outlet freshness and ledger growth against plain Python versions."""

import re
from collections import defaultdict

from pyspark.sql import functions as F
from newsloom.operators.articles import payload_articles
from newsloom.functions.fingerprint import content_hash
from newsloom.sources import tables
from tests.conftest import sf_dir


def test_outlet_freshness_quantiles_within_rank_error(spark):
    from newsloom.operators.reports import outlet_freshness

    items = payload_articles(tables.payloads(spark, sf_dir("0.01"))) \
        .dropDuplicates(["payload_id", "item_pos", "source_type"])
    got = {(r["source"], r["source_type"]): r for r in outlet_freshness(items, accuracy=100).collect()}
    lags = defaultdict(list)
    for r in items.where(F.col("published_at").isNotNull()).select(
            "source", "source_type", "published_at", "fetched_at").collect():
        lags[(r[0], r[1])].append((r[3] - r[2]).total_seconds() / 3600)
    assert set(got) == set(lags)
    for key, xs in lags.items():
        xs.sort()
        n = len(xs)
        r = got[key]
        assert r["dated_items"] == n
        assert abs(r["future_share"] - sum(x < 0 for x in xs) / n) < 1e-9
        for p, v in [(0.5, r["median_lag_hours"]), (0.95, r["p95_lag_hours"])]:
            # The sketch returns a value whose rank is within n / accuracy of p * n.
            lo = xs[max(0, int(p * n - n / 100) - 1)]
            hi = xs[min(n - 1, int(p * n + n / 100) + 1)]
            assert lo - 1e-9 <= v <= hi + 1e-9, (key, p, v, lo, hi)


def test_ledger_growth_matches_brute_force(spark):
    from newsloom.operators.reports import ledger_growth

    folder = sf_dir("0.01")
    items = payload_articles(tables.payloads(spark, folder)) \
        .withColumn("content_hash", content_hash("source_type", "title", "url", "summary"))
    ledger = tables.seen_hashes(spark, folder)
    runs = tables.collection_runs(spark, folder)
    got = {r["run_id"]: r for r in ledger_growth(items, ledger, runs).collect()}
    added = {}
    for r in ledger.collect():
        added[r["content_hash"]] = min(added.get(r["content_hash"], r["run_id"]), r["run_id"])
    per_run = defaultdict(set)
    for r in items.select("run_id", "content_hash").collect():
        if r[1] is not None:
            per_run[r[0]].add(r[1])
    run_ids = [r["run_id"] for r in runs.collect()]
    assert set(got) == set(run_ids)
    for run in run_ids:
        hashes = per_run.get(run, set())
        known = sum(1 for h in hashes if h in added and added[h] < run)
        g = got[run]
        assert (g["fingerprints"], g["already_known"]) == (len(hashes), known)
        assert abs(g["known_share"] - (known / len(hashes) if hashes else 0.0)) < 1e-12
        assert g["ledger_before"] == sum(1 for a in added.values() if a < run)
    assert any(g["already_known"] > 0 for g in got.values())
