"""Groups of articles with near-identical titles.

Two titles are linked when the Jaccard similarity of their character
5-gram sets (of the cleaned title) reaches a threshold; groups are the
connected components of those links.  The join is exact and never compares
all pairs:

1. Titles with the same gram set are collapsed first; they are trivially
   similar and join one group without forming pairs.
2. All possible grams are dealt into bins by their hash, into more bins than
   two similar sets can have different grams.  So some bins hold exactly the
   same grams of both.  A key stands for what a set has in a bin; several grams
   at once hardly ever agree by chance, however many titles there are.
3. Most keys belong to one set only and lead to nobody.  The others are marked
   in a bitmap of fixed size; a wrong mark costs time, never a result.  With the
   bitmap each set finds its shared keys by itself, so that keys of a single set
   never travel with it.  A second bitmap marks the keys of a crowd.
4. Similar sets agree in more than one bin.  Each set therefore leaves out the
   keys that most others share, as many as it can without losing a partner.
   Sets that share a key with a crowd, such as that of an empty bin,
   must also share a gram among the first ``m - ceil(t*m) + 1`` of each (``m``
   the set size), with grams ordered from rarest to most common.
5. Sets that share a key with few others are compared with each of them.  In a
   crowd of near-identical titles nearly all pairs would be candidates, though
   far fewer links hold them together.  Every set is therefore compared with a
   few pivots drawn for each of its keys first.  The draw prefers the same sets
   for all keys, so that a group has few pivots however many keys it shares.
6. Sets joined that way need no further comparison with each other; candidates
   are formed only between the parts found so far, so none is missed.
7. Sizes and 64-bit sketches of the gram sets settle most candidates where they
   meet.  The others are verified with the exact intersection size, and groups
   are the connected components of the verified links.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions import text as TX
from newsloom.operators.articles import project_articles, with_fingerprint
from newsloom.operators.components import connected_components
from newsloom.operators.dedup import first_wins
from newsloom.session import ship_package, stored
from newsloom.sources import tables

#: Sets drawn for each key that all others with the key are compared with.
PIVOTS = 3
#: Sets with the same key from which on they must share a rare gram too.
CROWD = 50
#: Sets are keyed by classes of size, each so many times as wide as the one before.
STEP = 1.25
#: Sets keyed in one task.
SETS_AT_ONCE = 20_000
#: Bits in each bitmap of keys: 32 MB, however many titles there are.
MARKS = 1 << 28
#: Bits of the bitmaps that one task puts together.
PAGE = 1 << 20


def char_grams(col, n: int = 5):
    """Distinct character ``n``-grams of a string column (empty when shorter than ``n``).

    ``col`` should be a plain column: the per-position lambda evaluates it
    once per gram.
    """
    s = F.coalesce(col, F.lit(""))
    idx = F.sequence(F.lit(1), F.greatest(F.char_length(s) - n + 1, F.lit(0)))
    grams = F.transform(idx, lambda i: F.substring(s, i, n))
    return F.when(F.char_length(s) >= n, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def sketch(grams: str):
    """64 bits, each telling whether an odd number of the grams falls to it."""
    return F.expr(f"aggregate({grams}, 0L, (now, g) -> now ^ shiftleft(1L, cast(pmod(xxhash64(g), 64) as int)))")


def _close(m_a: str, m_b: str, sketch_a: str, sketch_b: str, num: int, den: int):
    """Whether two sets can be similar by their sizes and sketches, which settles most pairs before any gram is cut."""
    sizes = F.least(m_a, m_b) * den >= F.greatest(m_a, m_b) * num
    # Sketches differ in no more bits than the sets do in grams.
    return sizes & (F.bit_count(F.col(sketch_a).bitwiseXOR(F.col(sketch_b))) * (num + den) <= (F.col(m_a) + F.col(m_b)) * (den - num))


def _verified(pairs: DataFrame, sets: DataFrame, num: int, den: int, n: int) -> DataFrame:
    """Those ``pairs(src, dst, ...)`` of gram sets whose Jaccard similarity is at least ``num / den``."""
    texts = sets.select("set_key", "clean", "m")
    common = F.size(F.array_intersect(char_grams(F.col("ta"), n), char_grams(F.col("tb"), n)))
    return pairs.join(texts.toDF("src", "ta", "ma"), "src").join(texts.toDF("dst", "tb", "mb"), "dst") \
                .where(common * (num + den) >= F.lit(num) * (F.col("ma") + F.col("mb"))).select(*pairs.columns)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hashed_grams(texts: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of the distinct ``n``-grams of every text."""
    sizes = np.array([len(t) for t in texts], np.int64)
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    text = np.repeat(np.arange(len(texts)), sizes)
    starts = np.flatnonzero(np.arange(len(letters)) + n <= np.cumsum(sizes)[text])
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(n):
        hashes = _mixed(hashes + letters[starts + i] + np.uint64(0x9E3779B97F4A7C15))
    text = text[starts]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def bin_keys(texts: list[str], sizes: np.ndarray, num: int, den: int, n: int) -> tuple[np.ndarray, ...]:
    """``(group, reach, key, grams)`` for each bin of each class of size that a text is keyed for.

    A text is keyed for its own class and for those that hold larger partners;
    each time is a group, numbered ``i``, ``i + len(texts)`` and so on for text
    ``i``.  Partners have a key in common among any ``reach`` of a group that
    are chosen by the same order.  ``grams`` tells how many grams a bin holds.
    """
    edges = STEP ** np.arange(int(np.log(sizes.max() * den / num + 1) / np.log(STEP)) + 3)
    own, last = (np.searchsorted(edges, x, "right") - 1 for x in (sizes, sizes * den // num))
    text, grams = hashed_grams(texts, n)
    found = []
    for step in range(int((last - own).max()) + 1):
        keyed = own + step <= last
        kind = np.where(keyed, own + step, 0)
        most = np.floor(2 * edges[kind + 1] * (den - num) / (den + num)).astype(np.int64)
        bins = np.where(keyed, most + 2 + most * 3 // 10, 0)
        # Two sets differ in no more bins than in grams.
        apart = (sizes + np.minimum(sizes * den // num, edges[kind + 1].astype(np.int64))) * (den - num) // (den + num)
        begin = np.cumsum(bins) - bins
        inside = keyed[text]
        owner, gram = text[inside], grams[inside]
        place = begin[owner] + (gram % bins[owner].astype(np.uint64)).astype(np.int64)
        held = np.zeros(bins.sum(), np.uint64)
        np.add.at(held, place, _mixed(gram))
        owner = np.repeat(np.arange(len(texts)), bins)
        nth = np.arange(len(owner)) - begin[owner]
        key = _mixed(_mixed(held) + (kind[owner] * 1_000_003 + nth + 1).astype(np.uint64))
        found.append((owner + step * len(texts), apart[owner] + 1, key, np.bincount(place, minlength=len(held))))
    return tuple(np.concatenate(x) for x in zip(*found))


def _page(rows: pd.DataFrame) -> pd.DataFrame:
    """One page of both bitmaps, compressed: shared keys, and those of a crowd among them."""
    marks = np.zeros((2, PAGE), bool)
    slots = rows["slot"].to_numpy() % PAGE
    marks[0, slots] = marks[1, slots[rows["crowded"].to_numpy()]] = True
    return pd.DataFrame({"page": rows["page"].iloc[:1],
                         "marks": [zlib.compress(np.packbits(marks, axis=1, bitorder="little").tobytes(), 1)]})


def shared_marks(sets: DataFrame, num: int, den: int, n: int) -> np.ndarray:
    """Bitmaps of the keys that several sets have, and of those that :data:`CROWD` have."""
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            _, _, key, grams = bin_keys(batch["clean"].tolist(), batch["m"].to_numpy(np.int64), num, den, n)
            # Empty bins are a crowd's anyway.  Half of a key tells most of them apart and takes half the room.
            yield pd.DataFrame({"short": key[grams > 0].astype(np.uint32).view(np.int32)})

    held = sets.select("clean", "m").mapInPandas(keys, "short int").groupBy("short").agg(F.count(F.lit(1)).alias("holders"))
    slot = F.pmod(F.col("short"), F.lit(MARKS))
    pages = held.where(F.col("holders") > 1).select(slot.alias("slot"), (F.col("holders") >= CROWD).alias("crowded")) \
                .withColumn("page", F.floor(F.col("slot") / PAGE)).groupBy("page").applyInPandas(_page, "page long, marks binary")
    marks = np.zeros((2, MARKS // PAGE, PAGE // 8), np.uint8)
    for row in stored(pages, "title-marks").collect():
        marks[:, row["page"]] = np.frombuffer(zlib.decompress(row["marks"]), np.uint8).reshape(2, -1)
    return marks.reshape(2, -1)


def shared_keys(sets: DataFrame, num: int, den: int, n: int) -> DataFrame:
    """``(set_key, m, sketch, key, crowded)`` of those :func:`bin_keys` by which every set still meets each partner."""
    marks = sets.sparkSession.sparkContext.broadcast(shared_marks(sets, num, den, n))

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            group, reach, key, grams = bin_keys(batch["clean"].tolist(), batch["m"].to_numpy(np.int64), num, den, n)
            slot = (key % np.uint64(MARKS)).astype(np.int64)
            shared, crowded = (marks.value[:, slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
            crowded |= grams == 0
            shared |= crowded
            # Keys that no other set has come first and lead to nobody, then those of few sets and of many grams.
            late = shared * 128 + crowded * 64 + 63 - np.minimum(grams, 63)
            order = np.lexsort((late.astype(np.uint64) << np.uint64(56) | key >> np.uint64(8), group))
            place = np.arange(len(order)) - np.searchsorted(group[order], group[order])
            order = order[(place < reach[order]) & shared[order]]
            rows = batch[["set_key", "m", "sketch"]].iloc[group[order] % len(batch)]
            yield rows.assign(key=key[order].view(np.int64), crowded=crowded[order])

    return sets.select("set_key", "m", "sketch", "clean") \
               .mapInPandas(chosen, "set_key long, m int, sketch long, key long, crowded boolean")


def rare_grams(sets: DataFrame, num: int, den: int, n: int) -> DataFrame:
    """``(set_key, gram)``: as many of each set's rarest grams as two similar sets need to share one."""
    occ = sets.select("set_key", "m", F.explode(char_grams(F.col("clean"), n)).alias("gram"))
    freq = occ.groupBy("gram").agg(F.count(F.lit(1)).alias("freq"))
    ordered = occ.join(freq, "gram").groupBy("set_key", "m").agg(F.sort_array(F.collect_list(F.struct("freq", "gram"))).alias("_o"))
    prefix_len = F.col("m") - F.expr(f"cast(({num} * m + {den} - 1) div {den} as int)") + 1
    return ordered.select("set_key", F.explode(F.slice("_o.gram", F.lit(1), prefix_len)).alias("gram"))


def with_rare_grams(crowded: DataFrame, sets: DataFrame, num: int, den: int, n: int) -> DataFrame:
    """``crowded(set_key, m, sketch, key)`` with keys that stand for a rare gram too, which similar sets also share."""
    grams = rare_grams(sets.join(crowded.select("set_key").distinct(), "set_key", "left_semi"), num, den, n)
    return crowded.join(grams, "set_key").select(F.xxhash64("key", "gram").alias("key"), "set_key", "m", "sketch")


def all_pairs(keys: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs of sets that have a key in common and may be similar, for keys that few sets have."""
    side = lambda name: keys.select("key", F.col("set_key").alias(name), F.col("m").alias(f"{name}_m"), F.col("sketch").alias(f"{name}_sketch"))
    return side("src").join(side("dst"), "key") \
                      .where((F.col("src") > F.col("dst")) & _close("src_m", "dst_m", "src_sketch", "dst_sketch", num, den)) \
                      .select("src", "dst")


def pivot_pairs(keys: DataFrame, num: int, den: int) -> DataFrame:
    """Each set with those of the ``PIVOTS`` sets drawn for every key it has that may be similar."""
    drawn = Window.partitionBy("key").orderBy(F.xxhash64("set_key"), "set_key")
    pivots = keys.withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= PIVOTS) \
                 .select("key", F.col("set_key").alias("dst"), F.col("m").alias("dst_m"), F.col("sketch").alias("dst_sketch"))
    return keys.join(pivots, "key").where((F.col("set_key") != F.col("dst")) & _close("m", "dst_m", "sketch", "dst_sketch", num, den)) \
               .select(F.greatest("set_key", "dst").alias("src"), F.least("set_key", "dst").alias("dst"))


def pairs_between(keys: DataFrame, num: int, den: int) -> DataFrame:
    """Candidate pairs of sets with different ``part``, as ``(src, dst, src_part, dst_part)``.

    Parts that share a key meet first, then their members, so that no
    pair within a part is ever formed.
    """
    met = keys.select("key", "part").distinct()
    parts = met.withColumnRenamed("part", "src_part").join(met.withColumnRenamed("part", "dst_part"), "key") \
               .where(F.col("src_part") < F.col("dst_part"))
    side = lambda name: keys.select("key", F.col("part").alias(f"{name}_part"), F.col("set_key").alias(name),
                                    F.col("m").alias(f"{name}_m"), F.col("sketch").alias(f"{name}_sketch"))
    return parts.join(side("src"), ["key", "src_part"]).join(side("dst"), ["key", "dst_part"]) \
                .where(_close("src_m", "dst_m", "src_sketch", "dst_sketch", num, den)) \
                .select("src", "dst", "src_part", "dst_part").distinct()


def _renamed(table: DataFrame, components: DataFrame) -> DataFrame:
    """Replace ``part`` by the component that it belongs to."""
    return table.join(components.toDF("part", "wider"), "part", "left") \
                .withColumn("part", F.coalesce("wider", "part")).drop("wider")


def similar_groups(docs: DataFrame, threshold: float = 0.8, n: int = 5) -> DataFrame:
    """``docs(content_hash, title)`` -> ``(content_hash, group_id, size)`` for groups of 2 or more."""
    t = Fraction(threshold).limit_denominator(10_000)
    num, den = t.numerator, t.denominator
    ship_package(docs.sparkSession)
    # The cleaned title is its own column: the gram lambda reads it once per
    # position, and must not re-run the cleaning regexes each time.
    g = docs.select("content_hash", TX.clean_text("title").alias("clean")).where(F.char_length("clean") >= n)
    g = g.withColumn("digest", F.unhex(F.sha2(F.array_join(F.array_sort(char_grams(F.col("clean"), n)), "\u0001"), 256)))
    # Read twice (gram sets, then documents back to their groups): stored once.
    g = stored(g, "titles")
    # One node per distinct gram set; its label starts as its smallest document.
    sets = g.groupBy("digest").agg(F.min("clean").alias("clean"), F.min("content_hash").alias("label"), F.count(F.lit(1)).alias("docs"))
    sets = sets.repartition(g.count() // SETS_AT_ONCE + 1, "digest").withColumn("grams", char_grams(F.col("clean"), n)) \
               .select("digest", "clean", "label", "docs", F.size("grams").alias("m"), sketch("grams").alias("sketch"),
                       F.monotonically_increasing_id().alias("set_key"))
    sets = stored(sets, "title-sets")
    keys = stored(shared_keys(sets, num, den, n), "title-keys")
    crowd = stored(with_rare_grams(keys.where("crowded"), sets, num, den, n), "title-crowds")
    # Links to pivots join most of a crowd; what is left to compare lies between the parts found so far.
    first = all_pairs(keys.where(~F.col("crowded")), num, den).unionByName(pivot_pairs(crowd, num, den)).distinct()
    near_pivots = connected_components(stored(_verified(first, sets, num, den, n), "title-links"))
    parted = _renamed(crowd.withColumn("part", F.col("set_key")), near_pivots)
    between = stored(_verified(pairs_between(parted, num, den), sets, num, den, n), "title-links-between")
    wider = connected_components(between.select(F.col("src_part").alias("src"), F.col("dst_part").alias("dst")))
    # Back to documents, leaving behind the sets that are alone.
    comp = _renamed(_renamed(sets.select("digest", "label", "docs", F.col("set_key").alias("part")), near_pivots), wider)
    groups = comp.groupBy("part").agg(F.min("label").alias("group_id"), F.sum("docs").alias("size")).where(F.col("size") >= 2)
    return g.select("content_hash", "digest").join(comp.select("digest", "part").join(groups, "part"), "digest") \
            .select("content_hash", "group_id", "size")


def similar_article_groups(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Articles in groups of near-identical titles (Jaccard of 5-grams >= 0.8)."""
    arts = with_fingerprint(project_articles(tables.landed_items(spark, tables_dir)))
    docs = first_wins(arts, ["content_hash"], ["file_name", "row_in_file"], ["title"])
    return similar_groups(docs, threshold)
