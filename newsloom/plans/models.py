"""Learned category classifiers and their evaluation.

Training data are headline-API rows of the merged batches: their request
category is the label, their title and description the text.  Rows whose
fingerprint (MD5 of title then url) ends in hex ``0``-``c`` train, ``d``-``f``
test, so the split is stable across runs and machines.  Features are hashed
term counts with IDF weights; models are estimators trained on the
cluster.  Held-out rows are scored once, and every figure comes from that.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, OneVsRest, RandomForestClassifier
from pyspark.ml.feature import HashingTF, IDF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions import text as TX
from newsloom.functions.fingerprint import title_link_hash
from newsloom.functions.keywords import with_news_type
from newsloom.operators.articles import project_articles
from newsloom.operators.boosting import BoostedTrees
from newsloom.session import work_dir
from newsloom.sources import tables

# Request categories of the headline API, in label-index order.
CATEGORIES = ["business", "entertainment", "general", "health", "science", "sports", "technology"]
TRAIN_DIGITS = "0123456789abc"
ROW_ID = ["file_name", "row_in_file"]
#: Training rows of a forest in one task.
ROWS_AT_ONCE = 8192


def with_features_text(df: DataFrame, title="title", body="description") -> DataFrame:
    return df.withColumn("words", TX.tokens(TX.clean_text(TX.compose_text(title, body))))


def training_rows(landed: DataFrame) -> DataFrame:
    """Labelled API rows (``category`` in CATEGORIES) with ``is_train``."""
    rows = landed.where((F.col("source_type") == "newsapi") & F.col("category").isin(*CATEGORIES))
    digit = F.substring(title_link_hash("title", "url"), 32, 1)
    return with_features_text(rows.withColumn("is_train", digit.isin(*list(TRAIN_DIGITS))))


def trained_classes(rows: DataFrame) -> list[str]:
    """Categories that occur among the training rows, in CATEGORIES order.

    Label indexes run over these only, so a one-vs-rest model never meets a
    class without positive examples.  At most ``len(CATEGORIES)`` values.
    """
    present = {r["category"] for r in rows.where("is_train").select("category").distinct().collect()}
    return [c for c in CATEGORIES if c in present]


def with_label(rows: DataFrame, classes: list[str]) -> DataFrame:
    """``label``: index of ``category`` among ``classes`` (-1 when absent)."""
    return rows.withColumn("label", (F.array_position(F.array(*[F.lit(c) for c in classes]),
                                                      F.col("category")) - 1).cast("double"))


def labelled_rows(landed: DataFrame) -> tuple[DataFrame, list[str]]:
    """Training and test rows with ``label`` and ``is_train``, and the trained classes."""
    rows = training_rows(landed)
    classes = trained_classes(rows)
    return with_label(rows, classes), classes


def feature_stages(width: int = 1 << 13):
    """TF-IDF vectors of a fixed width in which every term counts, hashed to a place."""
    return [HashingTF(inputCol="words", outputCol="tf", numFeatures=width), IDF(inputCol="tf", outputCol="features")]


def estimator(kind: str, seed: int = 42):
    if kind == "logistic":
        return LogisticRegression(maxIter=100, regParam=0.01, family="multinomial")
    if kind == "forest":
        return RandomForestClassifier(numTrees=100, maxDepth=12, seed=seed, featureSubsetStrategy="sqrt")
    if kind == "svm":
        # A tolerance of 1e-4 reaches the same held-out accuracy as 1e-6 in
        # about half the iterations (each one is a pass over the rows).
        return OneVsRest(classifier=LinearSVC(maxIter=100, regParam=0.01, tol=1e-4), parallelism=4)
    if kind == "boosted":
        return BoostedTrees(trees=30, depth=5)
    raise ValueError(f"unknown model kind {kind}")


def spread(rows: DataFrame, at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """The same rows in partitions of about ``at_once`` at most; few rows stay as they are.

    Forests keep a number for every feature of a row, 32 KB at the default
    width, and read a whole partition of them in each pass.
    """
    pieces = -(-rows.count() // at_once)
    if rows.rdd.getNumPartitions() >= pieces:
        return rows
    # Sorted, because the seeded draws of a forest go by the order of the rows.
    return rows.repartition(pieces, *ROW_ID).sortWithinPartitions(*ROW_ID)


def train(rows: DataFrame, kind: str, seed: int = 42) -> PipelineModel:
    chosen = rows.where("is_train")
    return Pipeline(stages=feature_stages() + [estimator(kind, seed)]).fit(spread(chosen) if kind == "forest" else chosen)


def predicted_label(classes: list[str], col="prediction"):
    return F.element_at(F.array(*[F.lit(c) for c in classes]), F.col(col).cast("int") + 1)


def evaluation(pred: DataFrame, label: str = "label_name", prediction: str = "predicted") -> DataFrame:
    """Accuracy, majority-class share and per-class precision, recall and F1."""
    report = per_class_report(pred, label, prediction)
    rows = pred.agg(F.count(F.lit(1))).scalar()
    correct = pred.agg(F.count_if(F.col(label) == F.col(prediction))).scalar()
    majority = pred.groupBy(label).count().agg(F.max("count")).scalar()
    return report.withColumn("accuracy", F.try_divide(correct.cast("double"), rows)) \
                 .withColumn("majority_share", F.try_divide(majority.cast("double"), rows))


def per_class_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class among labels and predictions: tp, fp, fn, precision, recall, F1 (0 on a zero denominator)."""
    pairs = df.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    tp = pairs.where(F.col("l") == F.col("p")).select(F.col("l").alias("class"), F.col("n").alias("tp"))
    fp = pairs.where(F.col("l") != F.col("p")).groupBy(F.col("p").alias("class")).agg(F.sum("n").alias("fp"))
    fn = pairs.where(F.col("l") != F.col("p")).groupBy(F.col("l").alias("class")).agg(F.sum("n").alias("fn"))
    classes = pairs.select(F.col("l").alias("class")).unionByName(pairs.select(F.col("p").alias("class"))) \
                   .where(F.col("class").isNotNull()).distinct()
    out = classes.join(tp, "class", "left").join(fp, "class", "left").join(fn, "class", "left")
    out = out.select("class", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["tp", "fp", "fn"]])
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), F.lit(0.0))
    out = out.withColumn("precision", p).withColumn("recall", r)
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
                    F.lit(0.0))
    return out.withColumn("f1", f1)


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")) \
             .agg(F.count(F.lit(1)).alias("n"))


def _fit_and_save(spark, tables_dir, kind, seed=42):
    """Fit and save a model, score the held-out rows once, and write their predictions and the evaluation."""
    rows, classes = labelled_rows(tables.landed_items(spark, tables_dir))
    model = train(rows, kind, seed)
    out = work_dir(spark, f"model-{kind}")
    model.write().overwrite().save(os.path.join(out, "model"))
    scored = os.path.join(out, "predictions")
    model.transform(rows.where(~F.col("is_train"))) \
         .select(*ROW_ID, F.col("category").alias("label_name"), predicted_label(classes).alias("predicted")) \
         .write.mode("overwrite").parquet(scored)
    test = spark.read.parquet(scored)
    evaluation(test).write.mode("overwrite").parquet(os.path.join(out, "evaluation"))
    return model, classes, test


def _test_predictions(spark, tables_dir, kind, seed=42) -> DataFrame:
    _, _, test = _fit_and_save(spark, tables_dir, kind, seed)
    return test.select(*ROW_ID, F.col("predicted").alias("prediction")).dropDuplicates(ROW_ID)


def classify_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of a seeded random forest."""
    return _test_predictions(spark, tables_dir, "forest")


def classify_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of one-vs-rest linear SVMs."""
    return _test_predictions(spark, tables_dir, "svm")


def classify_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of one-vs-rest gradient-boosted trees."""
    return _test_predictions(spark, tables_dir, "boosted")


def category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on API request categories and predict a category for every titled row.

    Held-out accuracy and per-class F1 are written next to the saved model.
    """
    model, classes, _ = _fit_and_save(spark, tables_dir, "logistic")
    landed = with_features_text(tables.landed_items(spark, tables_dir).where(F.col("title").isNotNull()))
    pred = model.transform(landed).withColumn("prediction", predicted_label(classes))
    return pred.select(*ROW_ID, "prediction").dropDuplicates(ROW_ID)


def _keyword_vs_category(spark, tables_dir):
    arts = project_articles(tables.landed_items(spark, tables_dir)) \
        .where((F.col("source_type") == "newsapi") & F.col("category").isNotNull())
    return with_news_type(arts)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of keyword labels against API categories."""
    return per_class_report(_keyword_vs_category(spark, tables_dir), "category", "news_type")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (API category, keyword label) pair."""
    return confusion_counts(_keyword_vs_category(spark, tables_dir), "category", "news_type")
