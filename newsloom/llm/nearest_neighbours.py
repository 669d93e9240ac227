"""Approximate nearest neighbours by a hierarchical k-means tree.

A bounded sample of the vectors is split by k-means, each cluster again, until
clusters are small; every vector then belongs to the leaf it falls into.  A
query walks the tree best bin first: a priority queue holds the nodes seen so
far, the one whose centre has the largest inner product with the query is
opened next, and leaves come out in the order in which they look worth a visit.

How many leaves to visit is measured, not guessed.  For a sample of queries the
true neighbours among all vectors are found by comparing with every vector, and
visits are widened leaf by leaf until the wanted share of them lies in visited
leaves.  Where vectors have no structure to exploit, that may be most leaves.

Neighbouring leaves are packed into shards of bounded size.  A query travels
once to each shard it visits, with the list of leaves to look into.  A large
leaf is cut into several shards, and a shard that very many queries visit is
searched by several tasks.  Equal vectors are one entry from the start.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from newsloom.session import cut_lineage, ship_package

#: Numbers in the sample that the tree is fitted on, and the most vectors in it.
SAMPLE_NUMBERS, SAMPLE_VECTORS = 8_000_000, 65_536
#: Clusters a node is split into, and the size below which a cluster stays whole: vectors in all, vectors sampled.
BRANCHES, LEAF_VECTORS, LEAF_SAMPLE = 8, 128, 12
#: Sampled queries whose true neighbours decide how many leaves are visited.
CALIBRATION_QUERIES = 400
#: Most vectors of a shard, and most queries that one task compares with a shard.
SHARD, QUERY_PART = 16_384, 16_384


def matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows of doubles, shorter ones filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        rows[i, :len(v)] = v
    return rows


@dataclass
class KMeansTree:
    """Centres of all nodes, the children of each, and the leaf number of each (-1: not a leaf).

    Leaves are numbered so that neighbours in the tree are neighbours in number.
    """

    width: int
    scale: float
    centres: list = field(default_factory=list)
    children: list = field(default_factory=list)
    leaf: list = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_sample: float = LEAF_SAMPLE) -> KMeansTree:
        scale = float(np.abs(sample).max()) if sample.size else 1.0
        tree = cls(sample.shape[1], scale)
        tree._grow(sample / scale, leaf_sample, np.random.default_rng(11))
        tree.centres = np.array(tree.centres)
        return tree

    def _grow(self, points: np.ndarray, leaf_sample: float, draw) -> int:
        node = len(self.centres)
        self.centres.append(points.mean(axis=0) if len(points) else np.zeros(self.width))
        self.children.append([])
        self.leaf.append(-1)
        nearest = _k_means(points, BRANCHES, draw) if len(points) > leaf_sample else np.zeros(len(points), int)
        parts = [points[nearest == c] for c in np.unique(nearest)]
        if len(parts) < 2:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
        else:
            self.children[node] = [self._grow(part, leaf_sample, draw) for part in parts]
        return node

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row falls into, following the nearest centre down."""
        rows, at = rows / self.scale, np.zeros(len(rows), dtype=int)
        found = np.full(len(rows), -1)
        while (open_rows := np.flatnonzero(found < 0)).size:
            order = open_rows[np.argsort(at[open_rows], kind="stable")]
            for same in np.split(order, np.flatnonzero(np.diff(at[order])) + 1):
                node = at[same[0]]
                if self.leaf[node] >= 0:
                    found[same] = self.leaf[node]
                else:
                    kids = np.array(self.children[node])
                    at[same] = kids[_nearest(rows[same], self.centres[kids])]
        return found

    def visits(self, queries: np.ndarray, count: int) -> Iterator[list[int]]:
        """For each query, the ``count`` leaves to visit first, best bin first."""
        for start in range(0, len(queries), 256):
            for row in (queries[start:start + 256] @ self.centres.T).tolist():
                waiting, found = [(0.0, 0)], []
                while waiting and len(found) < count:
                    _, node = heapq.heappop(waiting)
                    if self.leaf[node] >= 0:
                        found.append(self.leaf[node])
                    for kid in self.children[node]:
                        heapq.heappush(waiting, (-row[kid], kid))
                yield found


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _k_means(points: np.ndarray, k: int, draw, passes: int = 6) -> np.ndarray:
    centres = points[draw.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(passes):
        nearest = _nearest(points, centres)
        centres = np.array([points[nearest == c].mean(axis=0) for c in np.unique(nearest)])
    return _nearest(points, centres)


def best_rows(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int):
    """For each query, ``(positions, inner products)`` of its ``k`` best allowed rows, ties to smaller ids."""
    with np.errstate(invalid="ignore", over="ignore"):
        rough = np.where(allowed, queries @ rows.T, -np.inf)
        for query, scores in zip(queries, rough):
            least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            # The product of matrices may round equal scores apart, so near ones are looked at again.
            least -= 1e-9 * abs(least) if np.isfinite(least) else 0.0
            near = np.flatnonzero((scores >= least) & (scores > -np.inf))
            exact = (rows[near] * query).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            yield near[order], exact[order]


def _classes(rows: DataFrame, k: int) -> DataFrame:
    """Distinct vectors with their smallest id, and the ``k + 1`` smallest ids that bear them."""
    smallest = F.dense_rank().over(Window.partitionBy("embedding").orderBy("id"))
    return rows.withColumn("place", smallest).where(F.col("place") <= k + 1) \
               .groupBy("embedding").agg(F.min("id").alias("class"), F.sort_array(F.collect_set("id")).alias("ids"),
                                         F.max("sought").alias("sought"))


def _draw(classes: DataFrame, total: int, wanted: int, salt: int) -> list:
    """About ``wanted`` rows chosen by a hash of their class, at most twice as many."""
    chance = F.pmod(F.xxhash64("class", F.lit(salt)), F.lit(1_000_000)) < max(1, round(1e6 * wanted / max(total, 1)))
    return classes.where(chance).limit(2 * wanted).orderBy("class").collect()


def _true_neighbours(placed: DataFrame, queries: list, width: int, k: int) -> DataFrame:
    """``(query, class, leaf, copies, score)``: the best ``k`` vectors of each sampled query, over all vectors."""
    wanted = matrix([q.embedding for q in queries], width)
    sizes = np.array([len(q.embedding) for q in queries])

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            rows, ids = matrix(batch["embedding"], width), batch["class"].to_numpy()
            same_size = sizes[:, None] == batch["embedding"].map(len).to_numpy()[None, :]
            near, scores = zip(*best_rows(wanted, rows, ids, same_size, k))
            number, at = np.repeat(np.arange(len(near)), [len(n) for n in near]), np.concatenate(near)
            found = batch[["class", "leaf", "copies"]].iloc[at].assign(query=number, score=np.concatenate(scores))
            kept = pd.concat([kept, found] if kept is not None else [found]) \
                     .sort_values(["query", "score", "class"], ascending=[True, False, True]).groupby("query").head(k)
        if kept is not None:
            yield kept[["query", "class", "leaf", "copies", "score"]]

    found = placed.select("class", "embedding", "leaf", F.size("ids").alias("copies")) \
                  .mapInPandas(best, "query int, class long, leaf int, copies int, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "class")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def needed_visits(tree: KMeansTree, placed: DataFrame, queries: list, k: int, recall: float) -> int:
    """Leaves to visit so that the sampled queries find the share ``recall`` of their true neighbours."""
    if not queries:
        return 1
    truth = _true_neighbours(placed, queries, tree.width, k + 1).orderBy("query", "place").toPandas()
    order = list(tree.visits(matrix([q.embedding for q in queries], tree.width), tree.leaves))
    reached = np.zeros(tree.leaves + 1)
    for number, near in truth.groupby("query"):
        rank = {leaf: i for i, leaf in enumerate(order[number])}
        left = k + 1  # the query itself is among them
        for leaf, copies in zip(near["leaf"], near["copies"]):
            reached[rank[leaf]] += min(copies, left)
            left -= min(copies, left)
    share = np.cumsum(reached) / max(reached.sum(), 1)
    return min(tree.leaves, int(np.searchsorted(share, recall)) + 1)


def _shards(sizes: dict[int, int], leaves: int) -> tuple[np.ndarray, np.ndarray]:
    """First shard and number of shards of every leaf; neighbouring small leaves share one."""
    first, parts = np.zeros(leaves, dtype=int), np.ones(leaves, dtype=int)
    shard, filled = 0, 0
    for leaf in range(leaves):
        size = sizes.get(leaf, 0)
        if filled and filled + size > SHARD:
            shard, filled = shard + 1, 0
        first[leaf], parts[leaf] = shard, max(1, -(-size // SHARD))
        if parts[leaf] > 1:
            shard, filled = shard + parts[leaf], 0
        else:
            filled += size
    return first, parts


def search_shard(rows: pd.DataFrame, queries: pd.DataFrame, width: int, k: int) -> pd.DataFrame:
    """``(query, score, ids)``: the best ``k`` vectors of one shard for each query, in the leaves it visits."""
    if not len(rows) or not len(queries):
        return pd.DataFrame({"query": [], "score": [], "ids": []})
    data, ids = matrix(rows["embedding"], width), rows["class"].to_numpy()
    leaf, sizes = rows["leaf"].to_numpy(), rows["embedding"].map(len).to_numpy()
    found = []
    for start in range(0, len(queries), 128):
        part = queries.iloc[start:start + 128]
        visited = np.zeros((len(part), max(leaf.max(), part["leaves"].map(max).max()) + 1), dtype=bool)
        for flags, leaves in zip(visited, part["leaves"]):
            flags[leaves] = True
        allowed = visited[:, leaf] & (part["vector"].map(len).to_numpy()[:, None] == sizes)
        open_rows = np.flatnonzero(allowed.any(axis=0))
        near, scores = zip(*best_rows(matrix(part["vector"], width), data[open_rows], ids[open_rows],
                                      allowed[:, open_rows], k))
        found.append(pd.DataFrame({"query": np.repeat(part["query"].to_numpy(), [len(n) for n in near]),
                                   "score": np.concatenate(scores),
                                   "ids": rows["ids"].to_numpy()[open_rows[np.concatenate(near)]]}))
    return pd.concat(found)


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 20, recall: float = 0.95) -> DataFrame:
    """The ``k`` rows of largest inner product for each row where ``is_query`` holds, itself left out.

    Returns ``(query_id, rank, <id_col>, score)``, rank from 1, ties to the
    smaller id.  At least the share ``recall`` of the true neighbours is
    expected, and scores are exact.  Fewer rows come back where there are
    fewer candidates.  Rows without an id and null, empty or zero vectors,
    or such with a null or non-finite component, take no part; vectors of
    different sizes are never compared.  Repeated rows count once, and rows
    that share an id with the query are no candidates.  Ids are integers.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("embedding"),
                          F.coalesce(is_query, F.lit(False)).alias("sought")) \
                  .where(F.col("id").isNotNull() & F.coalesce(
                      F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                      & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    query_rows = rows.where("sought")
    # Only the k + 1 smallest ids of a class are kept, so whether it is sought comes from all its rows.
    classes = cut_lineage(_classes(rows, k).drop("sought")
                          .join(query_rows.select("embedding", "sought").distinct(), "embedding", "left"))
    total, sought, width = classes.agg(F.count(F.lit(1)), F.count("sought"), F.max(F.size("embedding"))).first()
    width = width or 1
    sample = _draw(classes.select("class", "embedding"), total, min(SAMPLE_VECTORS, SAMPLE_NUMBERS // width + 1), 1)
    tree = KMeansTree.fit(matrix([r.embedding for r in sample], width),
                          max(LEAF_SAMPLE, LEAF_VECTORS * len(sample) / max(total, 1)))
    shared = spark.sparkContext.broadcast(tree)

    @pandas_udf("int")
    def leaf_of(batch: pd.Series) -> pd.Series:
        return pd.Series(shared.value.place(matrix(batch, shared.value.width)))

    placed = cut_lineage(classes.withColumn("leaf", leaf_of("embedding")))
    asked = _draw(placed.where("sought").select("class", "embedding"), sought, CALIBRATION_QUERIES, 2)
    visits = needed_visits(tree, placed, asked, k, recall)
    first, parts = _shards(dict(placed.groupBy("leaf").count().collect()), tree.leaves)
    where = spark.sparkContext.broadcast((first, parts))

    @pandas_udf("array<struct<shard int, leaves array<int>>>")
    def route(batch: pd.Series) -> pd.Series:
        first, parts = where.value
        routes = []
        for leaves in shared.value.visits(matrix(batch, shared.value.width), visits):
            stops: dict[int, list[int]] = {}
            for leaf in leaves:
                for shard in range(first[leaf], first[leaf] + parts[leaf]):
                    stops.setdefault(int(shard), []).append(leaf)
            routes.append([{"shard": shard, "leaves": leaves} for shard, leaves in stops.items()])
        return pd.Series(routes)

    @pandas_udf("int")
    def shard_of(leaf: pd.Series, number: pd.Series) -> pd.Series:
        first, parts = where.value
        return pd.Series(first[leaf] + number % parts[leaf])

    routed = cut_lineage(placed.where("sought").select("class", "embedding", F.explode(route("embedding")).alias("r"))
                         .select("class", "embedding", "r.*"))
    tasks = routed.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / QUERY_PART).cast("int").alias("tasks"))
    spread = F.pmod(F.xxhash64("class"), F.lit(2**31 - 1))
    # One row for each shard: the tree's bounded number of leaves and the size of the data bound the table.
    held = placed.withColumn("shard", shard_of("leaf", spread)).join(tasks, "shard") \
                 .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    asking = routed.join(tasks, "shard").withColumn("part", F.pmod(spread, F.col("tasks")).cast("int")) \
                   .select("shard", "part", F.col("class").alias("query"), F.col("embedding").alias("vector"), "leaves")
    found = held.select("shard", "part", "class", "embedding", "ids", "leaf").groupBy("shard", "part") \
                .cogroup(asking.groupBy("shard", "part")) \
                .applyInPandas(lambda a, b: search_shard(a, b, width, k + 1),
                               "query long, score double, ids array<long>")
    each = found.select("query", "score", F.explode("ids").alias("id"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = each.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1) \
               .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("near"))
    # Copies of a vector share one search; each leaves itself out.
    by_vector = cut_lineage(best.join(placed.select(F.col("class").alias("query"), "embedding"), "query"))
    own = F.col("id")
    return query_rows.select("id", "embedding").distinct().join(by_vector, "embedding") \
                     .select("id", F.posexplode(F.slice(F.filter("near", lambda n: n["id"] != own), 1, k))
                             .alias("at", "n")) \
                     .select(F.col("id").alias("query_id"), (F.col("at") + 1).alias("rank"),
                             F.col("n.id").alias(id_col), F.col("n.score").alias("score"))
