"""Connected components of a link table, spread over the cluster.

Links are rewired towards the smallest node of each neighbourhood until every
component is a star around its smallest node.  Two steps alternate: a node's
larger neighbours are linked to the smallest node it knows, then its smaller
neighbours are.  Each pass at least halves long chains, so the number of
passes grows with the logarithm of the longest chain, and the loop ends only
when nothing changes.  Smallest nodes are found with pre-aggregated minima,
and a node with very many links takes part in joins only, which adaptive
execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.session import cut_lineage


def _link_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = links.select("hi", "lo").unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))) \
                .select(F.col("hi").alias("node"), F.col("lo").alias("other"))
    least = both.groupBy("node").agg(F.min("other").alias("least")) \
                .select("node", F.least("node", "least").alias("least"))
    return both.where(F.col("other") > F.col("node")).join(least, "node") \
               .select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = links.join(least, "hi").where(F.col("lo") != F.col("least")) \
                 .select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.unionByName(least.select("hi", F.col("least").alias("lo"))).distinct()


def connected_components(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``links(src, dst)`` -> ``(node, component)``, ``component`` being the smallest node reachable.

    Only nodes with a link to another node appear.  Links with a null end and
    links of a node to itself connect nothing; direction and repeats do not
    matter.
    """
    a, b = F.col(src), F.col(dst)
    now = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    mark = _mark(now)
    while True:
        now = cut_lineage(_link_smaller(_link_larger(now)))
        last, mark = mark, _mark(now)
        if mark == last:
            break
    roots = now.select(F.col("lo").alias("node")).distinct()
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component")) \
              .unionByName(roots.select("node", F.col("node").alias("component")))


def _mark(links: DataFrame) -> tuple:
    """Count and order-free checksum of a link table; equal tables have equal marks."""
    digest = F.xxhash64("hi", "lo")
    row = links.agg(F.count(F.lit(1)), F.sum(digest.cast("decimal(38,0)")), F.bit_xor(digest)).first()
    return tuple(row)
