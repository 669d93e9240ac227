"""Language identification by cross-parsing entropy.

A bounded sample of labelled text per language becomes a suffix automaton,
which accepts exactly the strings that occur in the sample.  A text is cut
greedily into phrases, each the longest match that the automaton offers at its
place.  Text of the sample's language falls into few long phrases, other text
into many short ones: ``phrases * log2(sample length) / text length`` estimates
how many bits a character costs given the sample, and the cheapest language
wins.

An automaton is laid out as a table of next states, so that all texts of a
batch, long ones in blocks, walk it side by side in NumPy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from newsloom.session import ship_package

UNDETERMINED = "und"
#: Characters walked in one go; a phrase ends where a block does.
BLOCK = 1024
#: Texts normalised and walked together.
TEXTS = 1000
#: Everything in ASCII but letters separates words.
_SEPARATORS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def normalise(text: str | None) -> bytes:
    """Lower-cased UTF-8 with every run of ASCII non-letters as one space; empty without any letter."""
    if not text or not any(map(str.isalpha, text)):
        return b""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_SEPARATORS).split())


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``sample``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in sample:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and byte not in moves[state]:
            moves[state][byte] = new
            state = link[state]
        if state >= 0:
            target = moves[state][byte]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                clone = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and moves[state].get(byte) == target:
                    moves[state][byte] = clone
                    state = link[state]
                link[target] = link[new] = clone
        last = new
    return moves


class PhraseCounter:
    """Counts the phrases of many texts against one sample.

    ``step[state, code]`` holds ``4 * next state + phrases ended``.  Where the
    automaton has no move, the phrase ends and the next one starts with this
    character; a character that the sample lacks is a phrase by itself.
    """

    def __init__(self, sample: bytes):
        self.bits = math.log2(max(2, len(sample)))
        moves = suffix_automaton(sample)
        self.codes = np.zeros(256, dtype=np.uint8)
        for code, byte in enumerate(sorted(set(sample)), 1):
            self.codes[byte] = min(code, 255)
        width = int(self.codes.max()) + 1
        start = np.zeros(width, dtype=np.int32)
        for byte, state in moves[0].items():
            start[self.codes[byte]] = 4 * state
        start[0] = 1
        self.step = np.empty((len(moves), width), dtype=np.int32)
        self.step[:] = start + 1
        self.step[0] = start
        sources = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
        taken = np.fromiter((b for m in moves for b in m), dtype=np.int64, count=len(sources))
        self.step[sources, self.codes[taken]] = 4 * np.fromiter((s for m in moves for s in m.values()),
                                                                dtype=np.int64, count=len(sources))

    def phrases(self, blocks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases in each column of ``blocks`` (characters down), columns sorted by falling length."""
        width, flat = self.step.shape[1], self.step.ravel()
        state = np.zeros(len(lengths), dtype=np.int64)
        count = np.zeros(len(lengths), dtype=np.int64)
        alive = np.searchsorted(-lengths, -np.arange(len(blocks)), side="left")
        for row, n in zip(blocks, alive):
            if not n:
                break
            move = flat[state[:n] * width + self.codes[row[:n]]]
            count[:n] += move & 3
            state[:n] = move >> 2
        return count + (state > 0)


def entropies(texts: list[bytes], counters: list[PhraseCounter]) -> np.ndarray:
    """Bits a character of each text under each sample; texts are normalised and not empty."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    blocks = -(-sizes // BLOCK)
    owner = np.repeat(np.arange(len(texts)), blocks)
    first = np.cumsum(blocks) - blocks
    place = np.arange(len(owner)) - first[owner]
    lengths = np.minimum(sizes[owner] - place * BLOCK, BLOCK)
    order = np.argsort(-lengths, kind="stable")
    joined = np.frombuffer(b"".join(texts) + bytes(BLOCK), dtype=np.uint8)
    starts = (np.cumsum(sizes) - sizes)[owner] + place * BLOCK
    out = np.zeros((len(texts), len(counters)))
    # Some thousand blocks at a time keep the working set in the cache.
    for at in range(0, len(order), 4096):
        chosen = order[at:at + 4096]
        chars = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(joined, BLOCK)[starts[chosen]].T)
        for k, counter in enumerate(counters):
            np.add.at(out[:, k], owner[chosen], counter.phrases(chars, lengths[chosen]))
    return out * np.array([c.bits for c in counters]) / sizes[:, None]


def language_samples(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     sample_docs: int = 64, sample_chars: int = 32_768) -> dict[str, bytes]:
    """A bounded sample of labelled text per language, the model's whole training input.

    At most ``sample_docs`` texts and ``sample_chars`` bytes per language, in
    the order of a hash of their ids; texts longer than ``sample_chars`` are
    used, and cut, only where a language has too few others.
    """
    rows = labelled.select(F.xxhash64(id_col).alias("draw"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang")).where("lang is not null and text rlike '\\\\p{L}'")
    long = F.char_length("text") > sample_chars
    drawn = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(long, "draw", "text"))) \
                .where(F.col("rank") <= sample_docs) \
                .select("lang", "rank", F.left("text", F.lit(sample_chars)).alias("text"))
    samples: dict[str, bytes] = {}
    for row in sorted(drawn.collect(), key=lambda r: (r.lang, r.rank)):
        so_far = samples.get(row.lang, b"")
        samples[row.lang] = (so_far + b" " + normalise(row.text))[:sample_chars].lstrip()
    return {lang: text for lang, text in samples.items() if text}


def predict_language(docs: DataFrame, samples: dict[str, bytes], text_col: str = "text") -> Column:
    """Struct column ``(lang_pred, score, bits)`` for the whole text in ``text_col``.

    ``lang_pred`` is the language of the cheapest sample, ties by name, or
    ``und`` for a null text, one without letters, or without any sample.
    ``bits`` is its cost a character.  ``score`` runs from 0 (undetermined)
    over 0.5 (two languages fit equally well) towards 1.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(sorted(samples.items()))

    @pandas_udf("struct<lang_pred string, score double, bits double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([name for name, _ in shared.value], dtype=object)
        counters = [PhraseCounter(sample) for _, sample in shared.value]
        for texts in batches:
            out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "bits": np.nan}, index=range(len(texts)))
            for at in range(0, len(texts) if len(names) else 0, TEXTS):
                ready = [normalise(t) for t in texts.iloc[at:at + TEXTS]]
                known = np.flatnonzero([len(t) > 0 for t in ready])
                if not len(known):
                    continue
                cost = entropies([ready[i] for i in known], counters)
                ranked = np.sort(cost, axis=1)
                second = ranked[:, 1] if len(names) > 1 else ranked[:, 0]
                out.loc[at + known, "lang_pred"] = names[cost.argmin(axis=1)]
                out.loc[at + known, "score"] = second / (ranked[:, 0] + second)
                out.loc[at + known, "bits"] = ranked[:, 0]
            yield out

    # Called non-deterministic so that a filter on the result does not make Spark predict twice.
    return predict.asNondeterministic()(F.col(text_col))
