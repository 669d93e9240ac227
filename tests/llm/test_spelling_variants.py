"""Spelling variants against edit distances of all pairs."""

import random
from collections import Counter

from newsloom.llm import spelling_variants as V


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def plain_variants(occurrences):
    counts = {w: n for w, n in Counter(occurrences).items() if w is not None and len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = []
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, form, root, counts[word], len(near[word]), counts.get(form)))
    return sorted(rows)


def test_equals_all_pairs(spark):
    rnd = random.Random(8)
    letters = "abcdeéèÿ"
    stems = ["".join(rnd.choices(letters, k=rnd.randint(4, 9))) for _ in range(150)]
    pool = []
    for stem in stems:
        for _ in range(6):  # slips of slips, so that forms make chains
            pool.append(stem)
            at = rnd.randrange(len(stem))
            stem = rnd.choice([stem[:at] + stem[at + 1:], stem[:at] + rnd.choice(letters) + stem[at:],
                               stem[:at] + rnd.choice(letters) + stem[at + 1:]])
    pool += ["aaaaaa" + "a" * i for i in range(5)] + ["listen", "silent", "enlist"]
    occurrences = [w for w in pool for _ in range(rnd.choice([1, 3, 4, 9, 20, 60]))]
    occurrences += [None, "", "chain"] + ["chainz"] * 3 + ["chainzz"] * 6 + ["chainzzz"] * 12 + ["chainzzzz"] * 24
    got = V.spelling_variants(spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int")).collect()
    want = plain_variants(occurrences)
    assert sorted(map(tuple, got)) == want
    assert ("chainz", "chainzz", "chainzzzz", 3, 1, 6) in want


def test_words(spark):
    texts = ["The ÀB, x-ray 12abc×dĀe\nÉté", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(V.words("t")).collect()]
    assert got == [["the", "Àb", "x", "ray", "abc×d", "e", "Été"], [], []]


def test_empty_table(spark):
    assert V.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
