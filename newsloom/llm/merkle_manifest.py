"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Every row becomes a leaf, the digest of its fields.  The leaves of a group, in
the order of their ids, are hashed eight at a time, the results again, until
one digest is left for the group; the groups' digests give the root in the same
way.  Whoever knows the root can check a single row with the digests beside
its way up, its siblings.

A level is one grouping: conditional aggregates spread the children of a parent
into eight slot columns.  All slots joined and hashed give the parent; all but
a child's own slot are its siblings.  Siblings are handed down from the root in
the same tables, so texts are read once and never travel, and no group of rows
is ever gathered: positions come from a distributed sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.session import cut_lineage

FANOUT = 8
SLOTS = [f"slot{i}" for i in range(FANOUT)]


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts written one after another."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*fields: str | Column) -> Column:
    """Digest of a row's fields, each with its length in bytes, so that no two rows read alike; null is ``-``."""
    written = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(w).cast("string"), F.lit(":"), w), F.lit("-")) for w in written])


def _positions(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``pos``, the place of each row in its ``tree`` by ``order`` from 0, and ``total``, the rows of the tree."""
    keys = ["tree", *order, "seen"]
    # Where a row was read from spreads equal rows over the sort.
    placed = cut_lineage(rows.withColumn("seen", F.monotonically_increasing_id()).repartitionByRange(*keys)
                         .sortWithinPartitions(*keys).drop("seen").withColumn("row", F.monotonically_increasing_id())
                         .withColumn("run", F.shiftright("row", 33)))
    earlier = Window.partitionBy("tree").orderBy("run")
    runs = placed.groupBy("tree", "run").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")) \
                 .select("tree", "run", (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"),
                         F.sum("n").over(Window.partitionBy("tree")).alias("total"))
    return placed.join(runs, ["tree", "run"]).withColumn("pos", F.col("row") + F.col("shift")) \
                 .drop("row", "run", "shift")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes(tree, pos, total, item)`` -> one table a level, of parents ``(tree, pos, total, slots, node, single)``.

    ``item`` is a struct with the field ``node``.  All trees get the same
    number of levels; the only node of a tree passes through unhashed
    (``single``).  The last table holds one row for each tree.
    """
    levels, width = [], nodes.agg(F.max("total")).first()[0] or 0
    span = 1
    while not levels or width > 1:
        slot = F.pmod("pos", F.lit(FANOUT))
        spread = nodes.groupBy("tree", F.floor(F.col("pos") / FANOUT).alias("pos")).agg(
            F.first("total").alias("total"),
            *[F.first(F.when(slot == i, F.col("item")), ignorenulls=True).alias(s) for i, s in enumerate(SLOTS)])
        single = F.col("total") <= span
        node = F.when(single, F.col("slot0.node")).otherwise(
            digest(*[F.coalesce(F.col(f"{s}.node"), F.lit("")) for s in SLOTS]))
        levels.append(cut_lineage(spread.withColumn("node", node).withColumn("single", single)))
        nodes = levels[-1].select("tree", "pos", "total", F.struct("node").alias("item"))
        width, span = -(-width // FANOUT), span * FANOUT
    return levels


def _hand_down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``tops(tree, siblings, top)`` -> ``(tree, item, siblings, top)`` for every node the levels were built from."""
    now = tops.withColumn("pos", F.lit(0).cast("long"))
    for level in reversed(levels):
        children = []
        for i, own in enumerate(SLOTS):
            before, after = ([F.coalesce(F.col(f"{s}.node"), F.lit("")) for s in part] for part in (SLOTS[:i], SLOTS[i + 1:]))
            step = F.struct(F.concat(F.lit(""), *before).alias("before"), F.concat(F.lit(""), *after).alias("after"))
            children.append(F.when(F.col(own).isNotNull(), F.struct(
                (F.col("pos") * FANOUT + i).alias("pos"), F.col(own).alias("item"),
                F.when(F.col("single"), F.col("siblings")).otherwise(F.concat(F.array(step), "siblings"))
                 .alias("siblings"))))
        now = level.join(now.select("tree", "pos", "siblings", "top"), ["tree", "pos"]) \
                   .select("tree", "top", F.explode(F.filter(F.array(*children), lambda c: c.isNotNull())).alias("c")) \
                   .select("tree", "top", "c.*")
    return now


def manifest(rows: DataFrame, fields: list[str], id_col: str = "doc_id", group_col: str = "lang",
             keep: list[str] | None = None) -> DataFrame:
    """``(<id_col>, <keep>, leaf, subroot, root, siblings)`` for every row.

    ``leaf`` is the digest of ``fields``, ``subroot`` that of the row's group,
    ``root`` that of all rows.  ``siblings`` lists, from the leaf up, the
    digests before and after the row's own at each level; with
    :func:`folded_root` they prove a row.  The columns in ``keep`` come along.

    Groups are ordered by name, a null group first, and rows by id, those
    without one first; rows with equal ids by their leaves.  Repeated rows are
    a leaf each.  A lone row is its group's digest.  Null fields differ from
    empty ones.  An empty table gives an empty manifest.
    """
    group = F.col(group_col).cast("string")
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), group), F.lit("-")).alias("tree"), F.col(id_col).alias("id"),
                         leaf_digest(*fields).alias("node"), F.struct(F.lit(0), *(keep or [])).alias("kept"))
    levels = _levels(_positions(leaves, "id", "node").select("tree", "pos", "total", F.struct("node", "id", "kept").alias("item")))
    groups = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    upper = _levels(_positions(groups, "name").select("tree", "pos", "total", F.struct("node", "name").alias("item")))
    root = upper[-1].select(F.col("node").alias("top"), F.lit("").alias("tree"),
                            F.array().cast("array<struct<before:string,after:string>>").alias("siblings"))
    subroots = _hand_down(upper, root).select(F.col("item.name").alias("tree"), "siblings",
                                              F.struct(F.col("item.node").alias("subroot"), F.col("top").alias("root")).alias("top"))
    return _hand_down(levels, subroots) \
        .select(F.col("item.id").alias(id_col), *[F.col("item.kept")[k].alias(k) for k in keep or []],
                F.col("item.node").alias("leaf"), "top.subroot", "top.root", "siblings")


def folded_root(leaf: str | Column, siblings: str | Column = "siblings") -> Column:
    """The root that a leaf leads to with these siblings; equal to the manifest's only for the row they belong to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, start, lambda node, step: digest(step["before"], node, step["after"]))


def siblings_digest(siblings: str | Column = "siblings") -> Column:
    """Digest of all siblings, from the leaf up and left to right."""
    return digest(F.array_join(F.transform(siblings, lambda step: F.concat(step["before"], step["after"])), ""))
