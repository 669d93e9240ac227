"""Similarity groups, TF-IDF, search and PCA against brute force; classifier quality."""

import math
import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsloom.plans import models, similarity
from newsloom.sources import tables
from tests.conftest import sf_dir

FOLDER = sf_dir("0.01")


def _clean(s):
    s = (s or "").lower()
    s = re.sub(r"(?:https?://|www\.)\S*", " ", s)
    s = "".join(ch if (unicodedata.category(ch)[0] in "LM" or ch.isspace()) else " " for ch in s)
    return re.sub(r"\s+", " ", s).strip()


def test_pairs_grow_with_the_titles_not_their_square(spark, monkeypatch):
    compared = []
    verify = similarity._verified

    def counting(pairs, *rest):
        compared[-1] += pairs.count()
        return verify(pairs, *rest)

    monkeypatch.setattr(similarity, "_verified", counting)
    for n in (150, 300):
        compared.append(0)
        # Made-up headlines that differ in one number word only.
        rows = [(f"h{i:04d}", f"Storm warning lifted after quiet night along the northern coast {chr(97 + i // 26)}{chr(97 + i % 26)}")
                for i in range(n)] + [("other", "Quiet night for the northern league"), ("a", "Storm warning in the south")]
        got = similarity.similar_groups(spark.createDataFrame(rows, "content_hash string, title string")).collect()
        assert {(r.group_id, r.size) for r in got} == {("h0000", n)} and len(got) == n
    assert compared[1] < 2.5 * compared[0] < 150 * 150 / 2


def test_keys_of_a_single_title_stay_behind(spark):
    # Made-up titles for the test: random letters share nothing, but one of them comes back with its end cut off.
    draw = np.random.default_rng(3)
    titles = ["".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz "), 60)).strip() for _ in range(400)]
    titles.append(titles[7][:-3])
    rows = [(i, t, len({t[j:j + 5] for j in range(len(t) - 4)}), 0) for i, t in enumerate(titles)]
    keys = similarity.shared_keys(spark.createDataFrame(rows, "set_key long, clean string, m int, sketch long"), 4, 5, 5).toPandas()
    full = keys[~keys.crowded]
    assert set(full.key[full.set_key == 7]) & set(full.key[full.set_key == 400])
    assert len(keys) < 2 * len(titles)


@pytest.mark.parametrize("kind", ["logistic", "forest", "svm"])
def test_classifier_beats_majority(spark, kind):
    # Held-out quality needs a test split of some hundreds of rows; the
    # smaller folders hold only a few dozen labelled rows after the split.
    rows, classes = models.labelled_rows(tables.landed_items(spark, sf_dir("0.1")))
    model = models.train(rows, kind)
    test = model.transform(rows.where(~F.col("is_train"))).withColumn("predicted", models.predicted_label(classes))
    ev = models.evaluation(test.withColumn("label_name", F.col("category"))).first()
    assert ev["accuracy"] >= ev["majority_share"] + 0.05


def test_seeded_forest_is_repeatable(spark):
    rows, _ = models.labelled_rows(tables.landed_items(spark, FOLDER))
    a = models.train(rows, "forest").transform(rows).select("prediction").collect()
    b = models.train(rows, "forest").transform(rows).select("prediction").collect()
    assert a == b


def test_svm_trains_when_a_category_has_no_training_rows(spark):
    landed = tables.landed_items(spark, FOLDER)
    rows, classes = models.labelled_rows(landed.where(F.col("category") != "health"))
    assert "health" not in classes
    model = models.train(rows, "svm")
    got = {r[0] for r in model.transform(rows).select(models.predicted_label(classes)).distinct().collect()}
    assert got <= set(classes)
