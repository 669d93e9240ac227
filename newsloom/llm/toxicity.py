"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled texts becomes TF-IDF vectors over the words whose
use differs between the labels.  For each document the examples of highest
cosine vote, weighted by their cosine, and are returned as evidence.

The search is exact.  Postings of each word are cut into blocks of examples,
and each word knows its largest weight in each block.  These give a ceiling for
every example of a block, so blocks are opened from the highest ceiling down,
until no block left can reach the nearest examples found.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from newsloom.session import ship_package

BLOCK = 64
WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Example:
    id: object
    text: str
    toxic: int


def telling_words(counts: list[Counter], toxic: np.ndarray, least: float) -> dict[str, int]:
    """Words whose share of texts differs between the labels by a chi-squared value of ``least`` or more."""
    found: Counter = Counter()
    among_toxic: Counter = Counter()
    for words, label in zip(counts, toxic):
        found.update(words.keys())
        if label:
            among_toxic.update(words.keys())
    n, ones = len(toxic), int(toxic.sum())
    chosen = []
    for word, df in found.items():
        expected, spread = df * ones / n, df * (n - df) * ones * (n - ones)
        if spread and (among_toxic[word] - expected) ** 2 * n ** 3 / spread >= least:
            chosen.append(word)
    return {word: i for i, word in enumerate(sorted(chosen))}


class LabelledIndex:
    """Block-max inverted index of labelled examples."""

    def __init__(self, examples: list[Example], neighbours: int = 15, least: float = 20.0):
        self.neighbours = neighbours
        counts = [Counter(WORD.findall(e.text.lower())) for e in examples]
        toxic = np.array([e.toxic for e in examples], dtype=np.int64)
        self.words = telling_words(counts, toxic, least)
        df = Counter(self.words[w] for c in counts for w in c if w in self.words)
        self.idf = np.array([np.log((1 + len(examples)) / (1 + df[i])) + 1 for i in range(len(self.words))])
        vectors = [self.vector(c) for c in counts]
        # Examples with the same label and the same heaviest word share blocks, which keeps ceilings low elsewhere.
        order = sorted(range(len(examples)),
                       key=lambda i: (toxic[i], vectors[i][0][vectors[i][1].argmax()] if len(vectors[i][0]) else -1, i))
        self.examples = [examples[i] for i in order]
        self.toxic = toxic[order]
        # What a text without any telling word is worth: the examples like it, and one vote at the overall rate.
        plain = np.array([not len(vectors[i][0]) for i in order], dtype=bool)
        self.rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
        self.plain = (self.toxic[plain].sum() + self.rate) / (plain.sum() + 1)
        entries = sorted((int(w), slot, weight) for slot, i in enumerate(order) for w, weight in zip(*vectors[i]))
        words, slots, weights = (np.array(x) for x in zip(*entries)) if entries else [np.empty(0, np.int64)] * 3
        self.slots, self.weights = slots, weights
        blocks = -(-len(examples) // BLOCK)
        cell = words * blocks + slots // BLOCK
        self.starts = np.searchsorted(cell, np.arange(len(self.words) * blocks + 1)).tolist()
        self.ceilings = np.zeros(len(self.words) * blocks)
        np.maximum.at(self.ceilings, cell, weights)
        self.ceilings = self.ceilings.reshape(len(self.words), blocks)

    def vector(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Telling words of a text and their TF-IDF weights, of length one."""
        known = sorted((self.words[w], n) for w, n in counts.items() if w in self.words)
        if not known:
            return np.empty(0, np.int64), np.empty(0)
        words, times = (np.array(x) for x in zip(*known))
        weights = (1 + np.log(times)) * self.idf[words]
        return words, weights / np.linalg.norm(weights)

    def nearest(self, words: np.ndarray, weights: np.ndarray) -> list[tuple[float, int]]:
        """``(cosine, example)`` of the nearest examples with a cosine above zero, ties by position."""
        ceilings = weights @ self.ceilings[words]
        blocks, found = self.ceilings.shape[1], []
        for block in np.argsort(-ceilings, kind="stable").tolist():
            # Rounding may put a sum a little above its ceiling.
            if ceilings[block] <= 0 or len(found) == self.neighbours and ceilings[block] < -found[-1][0] - 1e-9:
                break
            cosines = np.zeros(BLOCK)
            for word, weight in zip(words.tolist(), weights.tolist()):
                a, b = self.starts[word * blocks + block], self.starts[word * blocks + block + 1]
                if a < b:
                    cosines[self.slots[a:b] - block * BLOCK] += weight * self.weights[a:b]
            hits = np.flatnonzero(cosines)
            found += [(-round(c, 12), block * BLOCK + i) for c, i in zip(cosines[hits].tolist(), hits.tolist())]
            found = sorted(found)[:self.neighbours]
        return [(-c, i) for c, i in found]

    def score(self, text: str | None) -> tuple[float, list[tuple[float, int]]]:
        """Estimated probability of the toxic label, and the nearest examples."""
        words, weights = self.vector(Counter(w for w in WORD.findall((text or "").lower()) if w in self.words))
        if not len(words):
            return float(self.plain), []
        near = self.nearest(words, weights)
        votes = sum(c for c, _ in near)
        return float((sum(c * self.toxic[i] for c, i in near) + self.rate) / (votes + 1)), near


def labelled_examples(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "toxic", sample_docs: int = 4000, sample_chars: int = 20_000) -> list[Example]:
    """The bounded sample that the index learns from, drawn by a hash of the ids.

    At most ``sample_docs`` labelled texts of up to ``sample_chars`` characters
    each; rows without an id, text or label are not drawn.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")) \
                  .where("id is not null and toxic in (0, 1)").dropDuplicates(["id"])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
                .where(F.col("text").isNotNull() & (F.char_length("text") <= sample_chars))
    # The draw comes before the texts are read: twice as many ids as needed leave room for those without a text.
    drawn = known.orderBy(F.xxhash64("id"), "id").limit(2 * sample_docs)
    rows = texts.join(F.broadcast(drawn), "id").orderBy(F.xxhash64("id"), "id", "text").limit(sample_docs).collect()
    return [Example(r.id, r.text, r.toxic) for r in rows]


def toxicity(text, examples: list[Example], docs: DataFrame, neighbours: int = 15) -> Column:
    """Struct column ``(score, evidence)``: a probability, and the nearest examples with their cosine and label.

    A text without any telling word, as an empty or null one, scores the rate
    of the examples like it and has no evidence.  Without examples, or where
    the labels do not differ in any word, every text scores the overall rate.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(examples)
    built: list[LabelledIndex] = []

    @pandas_udf("score double, evidence array<struct<id string, cosine double, toxic int>>")
    def scores(texts: pd.Series) -> pd.DataFrame:
        if not built:
            built.append(LabelledIndex(shared.value, neighbours))
        index, rows = built[0], []
        for text in texts:
            score, near = index.score(text)
            rows.append((score, [{"id": str(index.examples[i].id), "cosine": c, "toxic": int(index.toxic[i])}
                                 for c, i in near]))
        return pd.DataFrame(rows, columns=["score", "evidence"])

    return scores(text)
