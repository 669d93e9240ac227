"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Each document gets a 64-bit fingerprint: every shingle of ``shingle_words``
consecutive words is hashed, and a fingerprint bit is set when it is set in
more than half of the hashes.  Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and groups are the connected components.

Links are found without comparing all pairs.  A fingerprint is cut into
segments.  If two fingerprints differ in at most ``max_bits`` bits, some
segment differs in at most ``max_bits // segments`` of them, so each
fingerprint looks up every value within that small Hamming ball of each of its
segments, and every match is verified on all 64 bits.

Documents with equal fingerprints are one entry from the start, so a large
group of copies, or all empty documents, costs a pre-aggregated row.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from newsloom.operators.components import connected_components
from newsloom.session import cut_lineage, ship_package

HASH_SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text as an unsigned 64-bit number; 0 for a text without words.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype=">u8")
    set_in = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        block = hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_in * 2 > len(hashes)).tobytes(), "big")


def fingerprint_column(text, shingle_words: int = 3):
    """SimHash of a text column as a signed 64-bit column with the same bits."""

    @pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(values.view(np.int64))

    return fingerprints(text)


def _segments(count: int) -> list[tuple[int, int]]:
    """``(shift, width)`` of each segment, together covering all bits."""
    edges = [BITS * i // count for i in range(count + 1)]
    return [(lo, hi - lo) for lo, hi in zip(edges, edges[1:])]


def close_fingerprints(prints: DataFrame, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """``prints(fp)``, distinct -> ``(src, dst)``: every pair differing in 1 to ``max_bits`` bits, once."""
    if not 0 <= max_bits < BITS or not 2 <= segments <= BITS // 2:
        raise ValueError("max_bits must be below 64, and segments between 2 and 32")
    radius = max_bits // segments
    tables, probes = [], []
    for number, (shift, width) in enumerate(_segments(segments)):
        value = F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << width) - 1))
        flips = [sum(1 << b for b in chosen) for n in range(radius + 1) for chosen in combinations(range(width), n)]
        # Of two values a flip pattern apart, the larger looks up the smaller.
        ball = F.filter(F.transform(F.array(*[F.lit(x).cast("long") for x in flips]), value.bitwiseXOR),
                        lambda near: near <= value)
        tables.append(F.struct(F.lit(number).alias("segment"), value.alias("value")))
        probes.append(F.transform(ball, _entry(number)))
    table = prints.select(F.col("fp").alias("b"), F.explode(F.array(*tables)).alias("k")).select("b", "k.*")
    probe = prints.select(F.col("fp").alias("a"), F.explode(F.concat(*probes)).alias("k")).select("a", "k.*")
    return probe.join(table, ["segment", "value"]) \
                .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)) \
                .select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")).distinct()


def _entry(segment: int):
    return lambda value: F.struct(F.lit(segment).alias("segment"), value.alias("value"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                   max_bits: int = 3, segments: int = 2) -> DataFrame:
    """One row per document: ``(<id_col>, fingerprint, component_id)``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the
    smallest id of the documents reachable over links, the document itself
    included.  A null or empty text has fingerprint zero and is linked like any
    other.  Repeated rows stay repeated.  A row without an id keeps its row but
    never names a component that has an id.  Other columns are ignored; an
    empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    prints = cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words)
                                     .alias("fp")))
    classes = cut_lineage(prints.groupBy("fp").agg(F.min("id").alias("least")))
    groups = connected_components(close_fingerprints(classes.select("fp"), max_bits, segments))
    named = classes.join(groups.withColumnRenamed("node", "fp"), "fp", "left") \
                   .select("fp", "least", F.coalesce("component", "fp").alias("component"))
    component_ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_print = named.join(component_ids, "component").select("fp", "component_id")
    return prints.join(by_print, "fp") \
                 .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")
