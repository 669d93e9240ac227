"""Keyword audit and outlet lags against plain Python."""

import datetime as dt
import random
import re
import statistics

from newsloom.functions.keywords import KEYWORD_LEXICON
from newsloom.operators.reports import keyword_audit

LETTER = r"[^\W\d_]"


def label(text, without=None):
    scores = [sum(w in text for w in set(words) - {without}) for _, words in KEYWORD_LEXICON]
    return KEYWORD_LEXICON[scores.index(max(scores))][0] if max(scores) else "general"


def test_keyword_audit(spark):
    rnd = random.Random(2)
    # Made-up headlines from keywords, words around them and noise.
    pool = [w for _, words in KEYWORD_LEXICON for w in words] + ["said", "apples", "votes", "zebra", "moon", "datas", "xtv"]
    rows = [("newsapi", " ".join(rnd.choices(pool, k=rnd.randint(1, 6))).title(), None,
             rnd.choice([None, "", "sports", "science", "other"])) for _ in range(400)]
    got = {r.keyword: tuple(r)[2:] for r in keyword_audit(
        spark.createDataFrame(rows, "source_type string, title string, summary string, category string")).collect()}
    want = {}
    for category, words in KEYWORD_LEXICON:
        for word in words:
            texts = [(t.lower() + " ", given) for _, t, _, given in rows if word in t.lower()]
            alone = re.compile(f"(?<!{LETTER}){re.escape(word)}(?!{LETTER})")
            want[word] = (len(texts), sum(not alone.search(t) for t, _ in texts), sum(label(t) != label(t, word) for t, _ in texts),
                          sum(bool(g) for _, g in texts), sum(g == category for _, g in texts))
    assert got == want and any(v[1] for v in want.values()) and any(v[2] for v in want.values())
