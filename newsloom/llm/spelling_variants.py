"""Spelling variants: which words are one typing slip away from a more frequent one.

One inserted, deleted or replaced letter changes the letter multiset of a word
in at most two places, seen as a binary vector with a bit for each letter and
repeat.  Letters are dealt into parts, so the slip touches at most two parts,
and two such words agree on all others.  Every word therefore signs with each
choice of parts left out: one to meet words a letter longer or shorter, two to
meet words of the same length, where a half of the word signs with them.  Words
that share a signature are compared letter by letter.  No pair is missed, and
the join is on plain keys.

Words are counted before anything else, so a word that makes up a large part of
the corpus costs one row.
"""

from __future__ import annotations

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.session import cut_lineage

#: Latin letters with and without accents, up to U+00FF.
LETTERS = "[A-Za-zÀ-ÿ]+"
PARTS = 5


def lower_ascii(text: str | Column) -> Column:
    """Lower-case A-Z and nothing else."""
    text = F.col(text) if isinstance(text, str) else text
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: str | Column) -> Column:
    """All runs of letters of a text in order, A-Z lower-cased; none for a null text."""
    return F.coalesce(F.regexp_extract_all(lower_ascii(text), F.lit(LETTERS), F.lit(0)),
                      F.array().cast("array<string>"))


def _letter_parts(word: Column) -> Column:
    """A hash for each part of the alphabet, of the letters the word has from it in order, repeats included."""
    letters = F.array_sort(F.split(word, ""))

    def dealt_to(part: int) -> Column:
        return F.xxhash64(F.filter(letters, lambda letter: F.ascii(letter) % PARTS == part))

    return F.array(*[dealt_to(part) for part in range(PARTS)])


def _meeting(left: DataFrame, right: DataFrame) -> DataFrame:
    """``(a, a_n, b, b_n)``: words of ``left`` and ``right`` that share a signature and are one slip apart."""
    return left.select("key", F.col("word").alias("a"), F.col("n").alias("a_n")) \
               .join(right.select("key", F.col("word").alias("b"), F.col("n").alias("b_n")), "key") \
               .where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1)).drop("key")


def close_words(counted: DataFrame) -> DataFrame:
    """``counted(word, n)``, distinct -> ``(word, near, near_n)``: every pair one slip apart, both ways."""
    dealt = cut_lineage(counted.withColumn("parts", _letter_parts(F.col("word")))
                        .withColumn("length", F.char_length("word")))
    half = F.floor(F.col("length") / 2).cast("int")

    def signed(*signatures: Column) -> DataFrame:
        return dealt.select("word", "n", F.explode(F.array(*signatures)).alias("key"))

    def sign(left_out: tuple[int, ...], *more: Column) -> Column:
        kept = [F.col("parts")[i] for i in range(PARTS) if i not in left_out]
        return F.xxhash64(F.lit(str(left_out)), *more, *kept)

    # A replaced letter leaves one half of the word as it is, which tells words with the same letters apart.
    halves = [F.concat(F.lit("<"), F.substring("word", F.lit(1), half)),
              F.concat(F.lit(">"), F.substring("word", half + 1, F.col("length")))]
    same_length = signed(*[sign(out, F.col("length"), part) for out in combinations(range(PARTS), 2) for part in halves])
    shorter = signed(*[sign((out,), F.col("length")) for out in range(PARTS)])
    longer = signed(*[sign((out,), F.col("length") - 1) for out in range(PARTS)])
    replaced = _meeting(same_length, same_length).where(F.col("a") < F.col("b"))
    pairs = replaced.unionByName(_meeting(shorter, longer)).distinct()
    return pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))).alias("p")) \
        .select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``forms(word, form)`` -> ``(word, root)``, following forms to the last; each pass doubles the steps taken."""
    now = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = cut_lineage(now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")))
        if now.where("moved").isEmpty():
            return now.select("word", "root")
        now = now.drop("moved")


def spelling_variants(occurrences: DataFrame, word_col: str = "word", min_chars: int = 5, min_count: int = 3,
                      ratio: float = 2) -> DataFrame:
    """One row per word of at least ``min_chars`` characters that occurs ``min_count`` times or more.

    Takes a row for each occurrence and returns ``(word, form, root, n,
    n_near, form_n)``: ``n`` occurrences, ``n_near`` words one slip away, the
    most frequent of which (ties: the first in code-point order) is ``form``
    if it occurs at least ``ratio`` times as often; ``root`` is where forms
    lead in the end, the word itself if it has none.  Null words are ignored.
    """
    counted = cut_lineage(occurrences.select(F.col(word_col).alias("word")).where(F.char_length("word") >= min_chars)
                          .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
    near = close_words(counted).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = cut_lineage(counted.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
                        .withColumn("known", F.col("form_n") >= ratio * F.col("n"))
                        .select("word", F.when(F.col("known"), F.col("best.near")).alias("form"), "n",
                                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(F.col("known"), F.col("form_n")).alias("form_n")))
    return found.join(_roots(found.where("form is not null")), "word", "left") \
                .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
