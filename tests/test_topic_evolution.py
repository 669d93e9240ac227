"""Learned topics: planted ones are found and followed by day."""

import datetime as dt
import random
from collections import Counter, defaultdict


from newsloom.plans import topic_evolution as T
from newsloom.sources import tables
from tests.conftest import sf_dir

# Made-up word lists, one for each planted topic.
SUBJECTS = {"sport": "goal match league striker keeper referee stadium coach",
            "space": "rocket orbit launch probe comet telescope crater lander",
            "food": "recipe butter oven flour pepper onion garlic dessert"}


def planted(days=20):
    """Invented articles: sport is steady, space takes off on the last day, food stops."""
    rnd, rows = random.Random(4), []
    for day in range(days):
        for subject, n in (("sport", 12), ("space", 60 if day == days - 1 else 4), ("food", 0 if day == days - 1 else 10)):
            for _ in range(n):
                text = " ".join(rnd.choices(SUBJECTS[subject].split(), k=12))
                rows.append((f"{len(rows):05d}", dt.date(2025, 5, 1) + dt.timedelta(days=day), text, subject))
    return rows


def test_planted_topics_are_found_and_followed(spark):
    rows = planted()
    rows += [("x1", None, rows[0][2], "sport"), ("x2", rows[0][1], "", "none"), ("x3", rows[0][1], rows[0][2], "sport")]
    docs = spark.createDataFrame(rows, "content_hash string, day date, text string, subject string")
    lexicon = tables.lemma_lexicon(spark, sf_dir("0.001"))
    articles, terms = T.article_topics(docs.drop("subject"), lexicon, topics=3)
    topic = {r.content_hash: r.topic for r in articles.collect()}
    assert len(topic) == len(rows) and topic["x1"] == topic["x3"] == topic["00000"] and topic["x2"] == T.NO_TOPIC
    seen = defaultdict(Counter)
    for key, _, _, subject in rows:
        seen[subject][topic[key]] += 1
    main = {subject: counts.most_common(1)[0] for subject, counts in seen.items() if subject != "none"}
    assert len({t for t, _ in main.values()}) == 3
    assert all(n >= 0.95 * sum(seen[s].values()) for s, (_, n) in main.items())
    days = {(r.topic, r.day): r for r in T.topic_days(articles, terms).collect()}
    last = max(d for _, d in days)
    assert days[main["space"][0], last].direction == "emerging"
    assert days[main["food"][0], last].direction == "declining"
    assert days[main["sport"][0], last].direction == "stable"
    assert set(days[main["space"][0], last].terms) & set(SUBJECTS["space"].split())


def test_counts_add_up_over_whole_table(spark):
    landed = tables.landed_items(spark, sf_dir("0.01"))
    got = T.topic_evolution(spark, sf_dir("0.01")).collect()
    articles = {r.content_hash: r.day for r in T.dated_articles(landed.union(landed)).where("day is not null").collect()}
    per_day = Counter(articles.values())
    days = (max(per_day) - min(per_day)).days + 1
    topics = {r.topic for r in got}
    assert len(topics) >= 2 and len(got) == days * len(topics)
    summed = Counter()
    for r in got:
        summed[r.day] += r.n
        assert r.day_total == per_day[r.day]
    assert summed == Counter({d: per_day[d] for d in summed})
    assert all(len({tuple(r.terms) for r in got if r.topic == t}) == 1 for t in topics)


def test_no_articles_and_no_words(spark, tmp_path):
    for name in ("landed_items", "lemma_lexicon"):
        spark.read.parquet(f"{sf_dir('0.001')}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert T.topic_evolution(spark, str(tmp_path)).collect() == []
    lone = spark.createDataFrame([("k", ["word"])], "text_key string, lemmas array<string>")
    assert T.text_topics(lone).first().topic == T.NO_TOPIC
