"""SimHash groups against a comparison of all pairs."""

import random

import pytest
import xxhash

from newsloom.llm import simhash


def plain_fingerprint(text, n=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, max_bits=3):
    prints = {i: plain_fingerprint(t) for i, t in rows}
    ids = sorted(prints)
    component = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and component[a] > component[b]:
                    component[a], changed = component[b], True
    return sorted((i, f"{prints[i]:016x}", component[i]) for i in ids)


def odd_rows():
    # Made-up texts: odd white space, non-ASCII letters, near copies, repeats and empties.
    rnd = random.Random(5)
    words = ["alpha", "Beta", "gamma", "DELTA", "é x", "ß", "zeta", "eta"]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "one two"), (6, "ONE\vtwo"), (7, "a a a a a a"),
            (8, "É É É"), (9, "é é é")]
    for i in range(10, 50):
        base = [rnd.choice(words) for _ in range(60)]
        rows += [(i, " ".join(base)), (i + 100, " ".join(base) + " tail"), (i + 200, " ".join(base))]
    return rows


def test_groups_equal_all_pairs_comparison(spark):
    rows = odd_rows()
    # Extra columns whose names the operator uses itself.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, fp string, id long")
    got = sorted(tuple(r) for r in simhash.simhash_groups(docs).collect())
    assert got == plain_groups(rows)


@pytest.mark.parametrize("max_bits,segments", [(3, 2), (3, 4), (3, 3), (0, 2), (5, 4)])
def test_no_close_pair_is_missed(spark, max_bits, segments):
    rnd = random.Random(max_bits * 10 + segments)
    centres = [rnd.getrandbits(64) for _ in range(6)] + [0, (1 << 64) - 1]
    prints = set(centres)
    for c in centres:
        for _ in range(25):
            prints.add(c ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 6))))
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    want = {(b, a) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) % (1 << 64)).bit_count() <= max_bits}
    found = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"), max_bits, segments)
    pairs = [tuple(r) for r in found.collect()]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == want


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (9, "x")], "doc_id long, text string")
    got = simhash.simhash_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 3), (3, 3), (3, 3), (9, 9)]
    assert simhash.simhash_groups(docs.limit(0)).collect() == []
