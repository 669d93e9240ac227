"""Gradient-boosted trees for texts: a model for each class against the rest.

The method is that of MLlib's ``GBTClassifier`` in ``OneVsRest``: trees fitted
to the gradient of the log loss by least variance.  MLlib keeps a number for
every feature of a row, though, and reads all of them for every level of every
tree.  A text has few of the thousands of words.  Here only the words that it
has are kept and counted, and the trees of all classes grow in the same passes.

1. Values of a feature are parted by up to ``bins - 1`` limits.  Limits are
   numbered by feature and size; a row keeps, for each feature, the last limit
   that its value exceeds, and nothing for a value below all limits, such as 0.
2. Each pass sums the gradients of the rows of each node by limit.  Sums meet in
   shares of the features, and only the best split of each share goes to the driver.
3. The memory of a task depends on the number of limits and nodes, not of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.session import cut_lineage, ship_package

#: Rows in one task.
ROWS_AT_ONCE = 32_768
#: Trees after which the rows are written to the shared folder.
CHAIN = 5
#: Splits whose gains differ by less, in proportion, are equally good; the first one is taken.
EVEN = 1e-9
_STATE = "label int, marks array<int>, margins array<double>"


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(row, value)`` of every element of a list column."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy(zero_copy_only=False)


def value_limits(rows: DataFrame, features: str, total: int, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """``(feature, limit)`` in order: midway between neighbouring values, or between quantiles of many values."""
    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(0)
            yield pa.RecordBatch.from_arrays([vectors.field("indices").flatten(), vectors.field("values").flatten()], ["feature", "value"])

    counted = rows.select(features).mapInArrow(values, "feature int, value double").where("value > 0") \
                  .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    up = Window.partitionBy("feature").orderBy("value")
    below = F.lit(total) - F.sum("n").over(Window.partitionBy("feature").orderBy(F.desc("value")))
    limits = counted.withColumn("below", below).withColumn("part", F.floor(F.col("below") * bins / total)) \
                    .withColumn("limit", (F.col("value") + F.lag("value", 1, 0.0).over(up)) / 2) \
                    .withColumn("new", F.col("part") > F.lag("part", 1, 0).over(up)) \
                    .withColumn("values", F.count(F.lit(1)).over(Window.partitionBy("feature"))) \
                    .where((F.col("below") > 0) & ((F.col("values") < bins) | F.col("new")))
    found = limits.select("feature", "limit").toPandas().sort_values(["feature", "limit"])
    return found["feature"].to_numpy(np.int64), found["limit"].to_numpy(np.float64)


def marked(vectors: pa.StructArray, feature: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, mark)``: for each feature of a row, the number of the last limit that its value exceeds."""
    row, place = _flat(vectors.field("indices"))
    _, value = _flat(vectors.field("values"))
    first, end = np.searchsorted(feature, place), np.searchsorted(feature, place, "right")
    mark = first - 1
    for i in range(int((end - first).max(initial=0))):
        inside = first + i < end
        mark[inside] += value[inside] > limit[first[inside] + i]
    return row[mark >= first], mark[mark >= first]


def nodes_of(splits: np.ndarray, rows: int, row: np.ndarray, mark: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row reaches in the tree of each class.

    ``splits[class, node]`` holds the marks ``[from, to)`` that lead from node
    ``k`` to ``2k + 2``; others lead to ``2k + 1``, and none leads on from a leaf.
    """
    node = np.zeros((len(splits), rows), np.int64)
    for at, (begin, end) in zip(node, splits.transpose(0, 2, 1)):
        # Few marks matter to a tree.
        asked = np.zeros(max(int(mark.max(initial=0)) + 1, int(end.max())), bool)
        for a, b in zip(begin, end):
            asked[a:b] = True
        its_row, its_mark = row[asked[mark]], mark[asked[mark]]
        for _ in range(levels):
            of_mark = at[its_row]
            right = np.zeros(rows, bool)
            right[its_row[(begin[of_mark] <= its_mark) & (its_mark < end[of_mark])]] = True
            at[:] = np.where(begin[at] < end[at], 2 * at + 1 + right, at)
    return node


def _sums(splits: np.ndarray, level: int, bounds: np.ndarray) -> Callable:
    """Number and gradients of the rows of each node of a level, in all and by mark, for each share of the marks."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, first, width, marks = len(splits), 2 ** level - 1, 2 ** level, int(bounds[-1])
        whole, by_mark = np.zeros((2, classes, width)), np.zeros((2, classes, width * marks))
        for batch in batches:
            label = batch.column("label").to_numpy()
            row, mark = _flat(batch.column("marks"))
            margins = batch.column("margins").flatten().to_numpy().reshape(len(label), classes)
            for c, node in enumerate(nodes_of(splits, len(label), row, mark, level)):
                side = np.where(label == c, 1.0, -1.0)
                gradient = 4 * side / (1 + np.exp(2 * side * margins[:, c]))
                here, there = node >= first, node[row] >= first
                cell = (node[row[there]] - first) * marks + mark[there]
                whole[0, c] += np.bincount(node[here] - first, minlength=width)
                whole[1, c] += np.bincount(node[here] - first, gradient[here], width)
                by_mark[0, c] += np.bincount(cell, minlength=width * marks)
                by_mark[1, c] += np.bincount(cell, gradient[row[there]], width * marks)
        by_mark = by_mark.reshape(2, classes * width, marks)
        for share, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
            yield pa.RecordBatch.from_pydict({"share": pa.array([share], pa.int32()), "whole": [whole.tobytes()],
                                              "by_mark": [by_mark[:, :, begin:end].tobytes()]})
    return sums


def _best(feature: np.ndarray, bounds: np.ndarray) -> Callable:
    """The best split of each node within a share: the marks ``[from, to)`` and the mean gradient on both sides."""
    def best(pieces: pd.DataFrame) -> pd.DataFrame:
        begin, end = bounds[pieces["share"].iloc[0]:][:2]
        n, total = sum(np.frombuffer(x) for x in pieces["whole"]).reshape(2, -1, 1)
        above = sum(np.frombuffer(x) for x in pieces["by_mark"]).reshape(2, len(n), end - begin)
        own = feature[begin:end]
        place, stop = np.arange(end - begin) - np.searchsorted(own, own), np.searchsorted(own, own, "right")
        # Rows above a limit are also above the lower ones of the feature.
        for i in range(int(place.max(initial=0)), 0, -1):
            above[:, :, np.flatnonzero(place == i) - 1] += above[:, :, place == i]
        # The first column stands for no split.
        right_n, right = np.concatenate([np.zeros((2, len(n), 1)), above], axis=2)
        with np.errstate(divide="ignore", invalid="ignore"):
            whole = total ** 2 / n
            gain = right ** 2 / right_n + (total - right) ** 2 / (n - right_n) - whole
            gain = np.where((right_n > 0) & (right_n < n) & (gain > EVEN * whole), gain, 0.0)
            at = np.argmax(gain >= gain.max(axis=1, keepdims=True) * (1 - EVEN), axis=1)
            node = np.arange(len(n))
            right_n, right, n, total = right_n[node, at], right[node, at], n[:, 0], total[:, 0]
            found = pd.DataFrame({"node": node, "gain": gain[node, at], "begin": begin + at - 1, "end": begin + np.append(0, stop)[at],
                                  "mean": total / n, "left": (total - right) / (n - right_n), "right": right / right_n})
        return found[n > 0]
    return best


def grown(state: DataFrame, classes: int, depth: int, feature: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(splits, values)`` of a tree for each class, fitted to the gradients of the rows."""
    splits = np.zeros((classes, 2 ** (depth + 1) - 1, 2), np.int64)
    values = np.zeros(splits.shape[:2])
    for level in range(depth):
        shares = state.mapInArrow(_sums(splits, level, bounds), "share int, whole binary, by_mark binary")
        found = shares.groupBy("share").applyInPandas(
            _best(feature, bounds), "node long, gain double, begin long, end long, mean double, left double, right double").toPandas()
        for number, choice in found.sort_values("begin").groupby("node"):
            c, node = number // 2 ** level, 2 ** level - 1 + number % 2 ** level
            best = choice[choice["gain"] >= choice["gain"].max() * (1 - EVEN)].iloc[0]
            values[c, node] = best["mean"]
            if best["gain"] > 0:
                splits[c, node] = best["begin"], best["end"]
                values[c, 2 * node + 1:2 * node + 3] = best["left"], best["right"]
        if not splits[:, 2 ** level - 1:].any():
            break
    return splits, values


class BoostedTrees(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """Trains boosted trees on sparse vectors without negative values; labels are 0, 1, 2 and so on."""

    def __init__(self, trees: int = 30, depth: int = 5, step: float = 0.1, bins: int = 32):
        super().__init__()
        self.trees, self.depth, self.step, self.bins = trees, depth, step, bins

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        ship_package(dataset.sparkSession)
        features, label = self.getFeaturesCol(), self.getLabelCol()
        total, classes = dataset.agg(F.count(F.lit(1)), F.max(label).cast("int") + 1).first()
        feature, limit = value_limits(dataset, features, total, self.bins)
        tasks = -(-total // ROWS_AT_ONCE)
        # All limits of a feature are in one share.
        bounds = np.searchsorted(feature, feature[np.arange(tasks) * len(feature) // tasks]) if len(feature) else np.zeros(1, np.int64)
        bounds = np.append(np.unique(bounds), len(feature))

        def begun(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, mark = marked(batch.column(1), feature, limit)
                ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, mark.astype(np.int32)),
                                                  _margins(np.zeros((batch.num_rows, classes)))], ["label", "marks", "margins"])

        state = dataset.select(F.col(label).cast("int").alias("label"), features).mapInArrow(begun, _STATE).repartition(tasks).persist()
        forest = []
        for i in range(self.trees):
            if i:
                moved = state.mapInArrow(_moved(*forest[-1], self.depth), _STATE)
                # The plan of a stored table holds those that it builds on, and soon takes longer than the job.
                before, state = state, (moved if i % CHAIN else cut_lineage(moved)).persist()
                state.count()
                before.unpersist()
            splits, values = grown(state, classes, self.depth, feature, bounds)
            # The first tree stands for the labels themselves, which are half their gradients.
            forest.append((splits, values * (self.step if i else 0.5)))
        state.unpersist()
        model = BoostedTreesModel()._set(depth=self.depth, limits=[feature.tolist(), limit.tolist()],
                                         splits=[s.tolist() for s, _ in forest], values=[v.tolist() for _, v in forest])
        return self._copyValues(model)


def _margins(margins: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(margins) + 1, dtype=np.int32) * margins.shape[1], margins.ravel())


def _moved(splits: np.ndarray, values: np.ndarray, depth: int) -> Callable:
    """Adds what a new tree says to the margins of the rows."""
    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = nodes_of(splits, batch.num_rows, *_flat(batch.column("marks")), depth)
            margins = batch.column("margins").flatten().to_numpy().reshape(batch.num_rows, len(splits))
            added = np.take_along_axis(values, node, axis=1).T
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("marks"), _margins(margins + added)],
                                             ["label", "marks", "margins"])
    return moved


class BoostedTreesModel(Model, HasFeaturesCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts the class whose trees give the largest margin."""

    depth = Param(Params._dummy(), "depth", "levels of splits in a tree")
    limits = Param(Params._dummy(), "limits", "features and the limits between their values, in order")
    splits = Param(Params._dummy(), "splits", "by tree, class and node: the numbers of the limits that lead to the right")
    values = Param(Params._dummy(), "values", "by tree, class and node: what the tree adds to the margin")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        feature, limit = (np.array(x) for x in self.getOrDefault("limits"))
        depth, splits, values = self.getOrDefault("depth"), np.array(self.getOrDefault("splits")), np.array(self.getOrDefault("values"))

        def predicted(vectors: pa.Array) -> pa.Array:
            row, mark = marked(vectors, feature, limit)
            margins = sum(np.take_along_axis(v, nodes_of(s, len(vectors), row, mark, depth), axis=1) for s, v in zip(splits, values))
            return pa.array(np.argmax(margins, axis=0).astype(np.float64))

        return dataset.withColumn(self.getPredictionCol(), F.arrow_udf(predicted, "double")(self.getFeaturesCol()))
