"""The day-by-topic grid of the trend jobs."""

import datetime as dt

from newsloom.plans import trends


def test_topics_that_occur_join_the_fixed_labels(spark):
    days = [dt.date(2024, 5, d) for d in (1, 2, 3)]
    counts = spark.createDataFrame([("gardening", days[0], 3), ("a", days[2], 1), (None, days[2], 1)],
                                   "topic string, day date, n long")
    got = {(r.topic, r.day): (r.n, r.share) for r in trends.series_from_counts(counts, ["a", "b"], observed=True).collect()}
    busy = {("gardening", days[0]): (3, 1.0), ("a", days[2]): (1, 0.5)}
    assert got == {(t, d): busy.get((t, d), (0, 0.0)) for t in ("a", "b", "gardening") for d in days}
    assert trends.series_from_counts(counts.limit(0), ["a"], observed=True).collect() == []
