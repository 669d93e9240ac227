"""Keyword labels for news items.

Six categories are scored by how many of their keywords occur as substrings
of the lower-cased text; the best score wins, ties go to the category listed
first, and an item with no hit is ``general``.  A category given with the
item (the headline API's request category) wins outright.  Scoring is plain
substring search, so ``said`` counts for ``ai`` and ``climate`` scores both
``climat`` and ``climate``; a keyword repeated in the text counts once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword lists per category, in priority order (earlier category wins ties).
# The lists must stay exactly as they are for labels to match existing data.
KEYWORD_LEXICON = [
    ("technology", ["ai", "intelligence artificielle", "tech", "technolog", "software",
                    "app", "digital", "cyber", "robot", "internet", "data", "algorithm",
                    "startup", "google", "apple", "microsoft", "meta", "tesla"]),
    ("business", ["business", "market", "stock", "économie", "economy", "finance",
                  "bank", "trade", "invest", "company", "ceo", "entreprise",
                  "dollar", "euro", "bourse", "croissance"]),
    ("politics", ["politic", "government", "election", "president", "minister",
                  "parlement", "vote", "law", "congress", "senate", "diplomacy",
                  "gouvernement", "ministre", "député"]),
    ("science", ["science", "research", "study", "scientist", "discover",
                 "space", "nasa", "climat", "climate", "environment", "energy",
                 "médical", "health", "covid", "vaccine", "cancer"]),
    ("sports", ["sport", "football", "basketball", "tennis", "match", "game",
                "player", "team", "champion", "olympic", "world cup", "league"]),
    ("entertainment", ["film", "movie", "music", "actor", "celebrity", "hollywood",
                       "series", "tv", "concert", "album", "netflix", "disney"]),
]
DEFAULT_LABEL = "general"
TOPIC_LABELS = [label for label, _ in KEYWORD_LEXICON] + [DEFAULT_LABEL]


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def keyword_scores(text: Column, lexicon=KEYWORD_LEXICON, whole_words: bool = False) -> list[Column]:
    """One integer column per category: distinct keywords found in ``text``."""
    scores = []
    for _, words in lexicon:
        hits = []
        for w in dict.fromkeys(words):
            if whole_words:
                hit = text.rlike(r"(?<!\p{L})" + _escape(w) + r"(?!\p{L})")
            else:
                hit = F.instr(text, w) > 0
            hits.append(hit.cast("int"))
        total = hits[0]
        for h in hits[1:]:
            total = total + h
        scores.append(total)
    return scores


def _escape(word: str) -> str:
    import re

    return re.escape(word)


def best_label(text: Column, lexicon=KEYWORD_LEXICON, whole_words: bool = False) -> Column:
    """Label of the best-scoring category of lower-cased ``text``."""
    scores = keyword_scores(text, lexicon, whole_words)
    candidates = [F.struct(s.alias("score"), F.lit(-i).alias("prio"), F.lit(label).alias("label"))
                  for i, ((label, _), s) in enumerate(zip(lexicon, scores))]
    best = F.greatest(*candidates)
    return F.when(best["score"] > 0, best["label"]).otherwise(F.lit(DEFAULT_LABEL))


def classification_text(source_type="source_type", title="title", summary="summary") -> Column:
    """Text scored for an item: title, a space, then its summary.

    Feed items contribute only the first 200 characters of their summary,
    forum posts and scraped headings only their title.
    """
    st = _c(source_type)
    summ = F.coalesce(_c(summary), F.lit(""))
    summ = (F.when(st.isin("reddit", "scraping"), F.lit(""))
            .when(st == F.lit("rss"), F.substring(summ, 1, 200))
            .otherwise(summ))
    return F.lower(F.concat(F.coalesce(_c(title), F.lit("")), F.lit(" "), summ))


def news_type(source_type="source_type", title="title", summary="summary",
              category="category", whole_words: bool = False) -> Column:
    """Keyword label of an article row; a non-empty given category wins."""
    cat = _c(category) if category is not None else F.lit(None).cast("string")
    label = best_label(classification_text(source_type, title, summary), whole_words=whole_words)
    return F.when(cat.isNotNull() & (cat != F.lit("")), cat).otherwise(label)


def with_news_type(df, source_type="source_type", title="title", summary="summary",
                   category="category", out: str = "news_type", whole_words: bool = False):
    """Add the keyword label as column ``out``.

    The scored text is computed once as its own column, so the keyword tests
    read it instead of repeating the text expression.
    """
    cat = _c(category) if category is not None else F.lit(None).cast("string")
    tmp = "_classify_text"
    with_text = df.withColumn(tmp, classification_text(source_type, title, summary)) \
                  .withColumn("_given_category", cat)
    label = best_label(F.col(tmp), whole_words=whole_words)
    given = F.col("_given_category")
    return with_text.withColumn(out, F.when(given.isNotNull() & (given != F.lit("")), given).otherwise(label)) \
                    .drop(tmp, "_given_category")
