"""Near-duplicate embeddings by collision counting on one-dimensional projections.

Vectors of length one are projected on random directions.  Two vectors collide
on a direction when one lies in the window around the other's projection.
Close vectors collide on nearly all directions, unrelated ones on about half,
so the number of collisions tells which pairs deserve an exact cosine.  The
number asked for is calibrated to keep pairs at the threshold.

Only vectors that could collide often are brought together: the projections of
each table of directions are cut into cells, and vectors meet where they share
all cells of a table.  With enough tables nearly every close pair meets.  A
cell with very many vectors is split into parts, and each pair of parts is
compared in a task of its own.

Equal vectors are one entry from the start.  Pairs never leave a task: it
returns, per vector, how many others it is linked to and one link towards its
local group, and a pair that meets in several tables counts in the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from newsloom.operators.components import connected_components
from newsloom.session import cut_lineage, ship_package

TABLES, PER_TABLE, CELL = 36, 16, 2.5
#: Directions on which collisions are counted, half the width of the window, and the share of close pairs to keep.
COUNTED, WINDOW, KEPT = 32, 0.9, 0.999
#: Most vectors of a cell that one task compares with each other.
PART = 512


@lru_cache(maxsize=8)
def _directions(size: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20_240_601)
    return draw.standard_normal((size, TABLES * PER_TABLE)), draw.uniform(0, CELL, TABLES * PER_TABLE)


def cells(unit: np.ndarray) -> np.ndarray:
    """For each row of unit vectors, the cell it falls into in every table, as a 64-bit hash."""
    directions, offsets = _directions(unit.shape[1])
    steps = np.floor((unit @ directions + offsets) / CELL).astype(np.int64).reshape(len(unit), TABLES, PER_TABLE)
    mixed = np.full((len(unit), TABLES), unit.shape[1], dtype=np.uint64)
    for i in range(PER_TABLE):
        mixed = (mixed ^ steps[:, :, i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def needed_collisions(cosine: float) -> int:
    """The count that a pair at this cosine reaches with probability ``KEPT``."""
    chance = math.erf(WINDOW / math.sqrt(2 * max(1e-12, 2 - 2 * cosine)))
    missed = 0.0
    for count in range(COUNTED + 1):
        missed += math.comb(COUNTED, count) * chance ** count * (1 - chance) ** (COUNTED - count)
        if missed > 1 - KEPT:
            return count
    return COUNTED


def unit_rows(vectors) -> np.ndarray:
    rows = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def close_pairs(group: np.ndarray, part: np.ndarray, across: np.ndarray, unit: np.ndarray,
                threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of the same group whose cosine reaches the threshold; rows are sorted by group.

    Where ``across`` is set, only rows of different parts are compared.
    """
    counted = (unit @ _directions(unit.shape[1])[0][:, :COUNTED]).astype(np.float32)
    needed, left, right = needed_collisions(threshold), [], []
    first = np.arange(len(group) - 1)
    apart = 1
    while len(first):
        first = first[first + apart < len(group)]
        first = first[group[first] == group[first + apart]]
        i, j = first, first + apart
        compared = ~across[i] | (part[i] != part[j])
        i, j = i[compared], j[compared]
        for at in range(0, len(i), 100_000):
            a, b = i[at:at + 100_000], j[at:at + 100_000]
            often = (np.abs(counted[a] - counted[b]) <= WINDOW).sum(axis=1) >= needed
            a, b = a[often], b[often]
            close = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
            left.append(a[close])
            right.append(b[close])
        apart += 1
    return (np.concatenate(left), np.concatenate(right)) if left else (first, first)


def local_links(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """``(id, links, root)`` for the rows of some whole groups that have a close pair first met here."""
    found = []
    for _, same in rows.groupby(rows["embedding"].map(len), sort=False):
        same = same.reset_index(drop=True)
        unit = unit_rows(same["embedding"])
        group = same.groupby(["table", "cell", "low", "high"], sort=False).ngroup().to_numpy()
        i, j = close_pairs(group, same["part"].to_numpy(), (same["low"] != same["high"]).to_numpy(), unit, threshold)
        if not len(i):
            continue
        used, place = np.unique(np.concatenate([i, j]), return_inverse=True)
        cell, a, b = cells(unit[used]), place[:len(i)], place[len(i):]
        table = same["table"].to_numpy()[i]
        new = np.ones(len(i), dtype=bool)
        for earlier in range(int(table.max())):
            new &= (table <= earlier) | (cell[a, earlier] != cell[b, earlier])
        a, b = a[new], b[new]
        ids, copies = same["id"].to_numpy()[used], same["copies"].to_numpy()[used]
        links = np.zeros(len(used), dtype=np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        root = ids.copy()
        while True:
            least = np.minimum(root[a], root[b])
            before = root.copy()
            np.minimum.at(root, a, least)
            np.minimum.at(root, b, least)
            if (root == before).all():
                break
        linked = links > 0
        found.append(pd.DataFrame({"id": ids[linked], "links": links[linked], "root": root[linked]}))
    return pd.concat(found) if found else pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     threshold: float = 0.9) -> DataFrame:
    """One row per vector: ``(<id_col>, n_links, component_id, kept)``.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``
    found; ``component_id`` is the smallest id reachable over links;
    ``kept`` marks the row that bears it.  A null, empty or zero vector, one
    with a null or non-finite component and one without an id links with
    nothing, and vectors of different sizes never link.  Repeated rows count
    each.  Ids are integers.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("embedding"))
    sound = F.col("id").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = cut_lineage(rows.where(sound).groupBy("embedding")
                          .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))

    @pandas_udf("array<long>")
    def cells_of(batch: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(batch), dtype=object)
        for _, same in batch.groupby(batch.map(len)):
            for at, row in zip(same.index, cells(unit_rows(same))):
                out[at] = row
        return out

    placed = cut_lineage(classes.select("id", F.posexplode(cells_of("embedding")).alias("table", "cell")))
    sizes = cut_lineage(placed.groupBy("table", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    # A vector in a split cell goes to every pair of parts that has its own part in it.
    parts = F.ceil(F.col("n") / PART).cast("int")
    met = placed.join(sizes, ["table", "cell"]) \
                .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")) \
                .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))) \
                .select("id", "table", "cell", "part", F.least("part", "other").alias("low"),
                        F.greatest("part", "other").alias("high"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, waiting = ["table", "cell", "low", "high"], None
        for batch in batches:
            waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            # The last group may go on in the next batch.
            last = (waiting[keys] == waiting[keys].iloc[-1]).all(axis=1)
            if not last.all():
                yield local_links(waiting[~last], threshold)
                waiting = waiting[last]
        if waiting is not None and len(waiting):
            yield local_links(waiting, threshold)

    found = cut_lineage(met.join(classes, "id").repartition("table", "cell", "low", "high")
                        .sortWithinPartitions("table", "cell", "low", "high")
                        .mapInPandas(links, "id long, links long, root long"))
    components = connected_components(found.select("id", "root"), "id", "root")
    counted = classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left") \
                     .join(components.withColumnRenamed("node", "id"), "id", "left") \
                     .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                             F.coalesce("component", "id").alias("component_id"))
    # Rows that link with nothing look for no class.
    sought = rows.withColumn("embedding", F.when(sound, F.col("embedding")))
    return sought.join(cut_lineage(counted), "embedding", "left") \
                 .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component_id", "id").alias("component_id")) \
                 .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
