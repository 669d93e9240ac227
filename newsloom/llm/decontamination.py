"""Passages of a benchmark inside training documents, allowing for small edits.

A passage counts as found when some stretch of a document turns into it with at
most ``max_edits`` edits per character.  Each edit can spoil only the few
character q-grams that cover it, so a true match keeps a known number of the
passage's q-grams, all near one diagonal (text position minus passage
position).  Shared q-grams are counted in overlapping diagonal bands; bands
that reach the number are aligned to decide, neighbouring ones together.

Documents are searched where they lie; only the passages travel, in blocks of
bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from newsloom.session import ship_package

Q = 12
#: A passage is indexed by every fourth of its q-grams; an edit covers three of those at most.
STEP = 4
#: Longer items are looked for in pieces of about this many bytes.
PIECE = 400
#: Bytes of text searched at a time; a longer text is searched in overlapping parts.
PART = 1_000_000
#: Shared q-grams counted at a time.
HITS = 4_000_000
#: Bytes of benchmark text sent to the tasks at a time.
BLOCK_BYTES = 8_000_000

_FOLDED = bytes(32 if chr(b).isspace() and b < 128 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def folded(text: str) -> bytes:
    """UTF-8 with A-Z lower-cased and every ASCII white space a blank; positions stay the same."""
    return text.encode("utf-8", "replace").translate(_FOLDED)


def _codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code of the q-gram at each position."""
    n = len(data) - Q + 1
    words = np.lib.stride_tricks.as_strided(data[:8].view("<u8"), (len(data) - 7,), (1,))
    return words[:n] * np.uint64(0x9E3779B97F4A7C15) ^ words[Q - 8:Q - 8 + n]


def align(piece: np.ndarray, text: np.ndarray, shifts: int) -> tuple[int, int]:
    """Fewest edits between ``piece`` and a stretch of ``text``, and where that stretch ends.

    The stretch starts anywhere among the first ``shifts`` positions, and the
    alignment stays on the diagonals that these starts open.
    """
    padded = np.concatenate([text, np.full(max(0, len(piece) + shifts - len(text)), -1)])
    across = np.arange(shifts)
    cost = np.zeros(shifts, dtype=np.int64)
    for i, byte in enumerate(piece):
        skipped = np.append(cost[1:], len(piece) + 1) + 1
        cost = np.minimum(cost + (padded[i:i + shifts] != byte), skipped)
        cost = np.minimum.accumulate(cost - across) + across
    # Places past the end of the text stand for no characters.
    ends = np.minimum(len(piece) + across, len(text))
    best = int(cost.argmin())
    return int(cost[best]), int(ends[best])


@dataclass(frozen=True)
class Match:
    """``text[start:end]`` of a document, in bytes, is ``item`` but for ``edits`` edits."""

    item: int
    start: int
    end: int
    edits: int


class Passages:
    """The q-gram index of a set of passages."""

    def __init__(self, items: Iterable[str], max_edits: float, min_bytes: int):
        self.pieces, self.item_of = [], []
        for number, text in enumerate(items):
            whole = folded(text).strip()
            parts = max(1, math.ceil(len(whole) / PIECE))
            if len(whole) >= max(min_bytes, Q):
                edges = [len(whole) * i // parts for i in range(parts + 1)]
                self.pieces += [np.frombuffer(whole[a:b], np.uint8) for a, b in zip(edges, edges[1:])]
                self.item_of += [number] * parts
        sizes = np.array([len(p) for p in self.pieces], dtype=np.int64)
        grams = (sizes - Q) // STEP + 1
        # No more edits than leave at least one indexed q-gram whole.
        self.edits = np.minimum((sizes * max_edits).astype(np.int64), (grams - 1) // (Q // STEP))
        self.needed = grams - self.edits * (Q // STEP)
        self.width = int(self.edits.max(initial=0)) + 1
        self.shift = 2 * PIECE + self.width
        codes = [_codes(p)[::STEP] for p in self.pieces] or [np.empty(0, np.uint64)]
        piece = np.repeat(np.arange(len(sizes)), grams)
        place = (np.arange(len(piece)) - np.repeat(np.cumsum(grams) - grams, grams)) * STEP
        order = np.argsort(np.concatenate(codes), kind="stable")
        self.codes, self.first, self.count = np.unique(np.concatenate(codes)[order], return_index=True, return_counts=True)
        self.piece, self.place = piece[order], place[order]
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self._slot(self.codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(44)

    def _bands(self, data: np.ndarray) -> np.ndarray:
        """``(piece, first diagonal, diagonals)`` of the bands with enough shared q-grams, neighbours joined."""
        codes = _codes(data)
        at = np.flatnonzero(self.seen[self._slot(codes)])
        found = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        real = self.codes[found] == codes[at]
        at, found = at[real], found[real]
        # A long run of one character shares each of its q-grams with many places of a piece: count by parts.
        part = np.cumsum(self.count[found]) // HITS
        edges = np.searchsorted(part, np.arange(1, part.max(initial=0) + 1))
        counted = [self._halves(a, f) for a, f in zip(np.split(at, edges), np.split(found, edges))]
        halves, inverse = np.unique(np.concatenate([h for h, _ in counted]), return_inverse=True)
        shared = np.bincount(inverse, np.concatenate([n for _, n in counted]), len(halves) + 1).astype(np.int64)
        # Bands are twice as wide as edits can move a match, and start every half of that.
        keys = np.union1d(halves, halves - 1)
        total = np.zeros(len(keys), np.int64)
        for half in (keys, keys + 1):
            slot = np.searchsorted(halves, half)
            total += np.where(np.append(halves, -1)[slot] == half, shared[slot], 0)
        keys = keys[total >= self.needed[keys >> 32]]
        first = np.flatnonzero(np.diff(keys, prepend=-2) != 1)
        bands = np.diff(np.append(first, len(keys)))
        return np.stack([keys[first] >> 32, (keys[first] & 0xFFFFFFFF) * self.width - self.shift, (bands + 1) * self.width], axis=1)

    def _halves(self, at: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The half bands of the q-grams found at some places of a text, and how many each has."""
        times = self.count[found]
        entry = np.repeat(self.first[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
        diagonal = np.repeat(at, times) - self.place[entry] + self.shift
        return np.unique(self.piece[entry] * (1 << 32) + diagonal // self.width, return_counts=True)

    def find_all(self, texts: list[str | None]) -> list[list[Match]]:
        """For each text, the best match of every item that occurs in it."""
        best: list[dict[int, Match]] = [{} for _ in texts]
        if self.pieces:
            for owner, base, part in _parts(texts):
                self._search(owner, base, part, best)
        return [sorted(b.values(), key=lambda m: (m.start, m.item)) for b in best]

    def _search(self, owner: list[int], base: list[int], part: list[bytes], best: list[dict[int, Match]]) -> None:
        """Search several texts, or parts of texts, in one array; the gaps cost more edits than are allowed."""
        gap = bytes(self.width + Q)
        sizes = np.array([len(p) for p in part])
        starts = np.cumsum(sizes + len(gap)) - sizes
        joined = gap + gap.join(part) + gap
        data = np.frombuffer(joined, np.uint8)
        for number, diagonal, width in self._bands(data).tolist():
            allowed = int(self.edits[number])
            low, high = diagonal - allowed, diagonal + width + allowed
            # Joined bands may reach over several short texts, and each has a match of its own.
            last = np.searchsorted(starts, high + len(self.pieces[number]), side="right")
            for k in range(max(0, np.searchsorted(starts, low, side="right") - 1), last):
                begin, end = int(starts[k]), int(starts[k] + sizes[k])
                found = self._best_in(joined, data, number, max(low, begin - allowed), min(high, end), end + allowed)
                if found is None:
                    continue
                edits, start, end = found[0], *(min(max(0, x - begin), len(part[k])) + base[k] for x in found[1:])
                match = Match(self.item_of[number], start, end, edits)
                known = best[owner[k]].get(match.item)
                if known is None or (edits, start) < (known.edits, known.start):
                    best[owner[k]][match.item] = match

    def _best_in(self, joined: bytes, data: np.ndarray, number: int, low: int, high: int, stop: int) -> tuple[int, int, int] | None:
        """``(edits, start, end)`` of the best match of a piece that starts from ``low`` to ``high`` and ends by ``stop``."""
        piece, allowed = self.pieces[number], int(self.edits[number])
        stop = min(stop, high + len(piece) + allowed)
        if high <= low or stop - low < len(piece) - allowed:
            return None
        exact = joined.find(piece.tobytes(), low, stop)
        if exact >= 0:
            return 0, exact, exact + len(piece)
        edits, length = align(piece, data[low:stop].astype(np.int64), high - low)
        if edits > allowed:
            return None
        end = low + length
        return edits, end - _matched_length(piece[::-1], data[max(0, end - len(piece) - allowed):end][::-1]), end


def _matched_length(piece: np.ndarray, text: np.ndarray) -> int:
    """Length of the start of ``text`` that is closest to the whole of ``piece``."""
    row = np.arange(len(text) + 1)
    steps = np.arange(len(text) + 1)
    for i, byte in enumerate(piece, 1):
        new = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (text != byte)]))
        row = np.minimum.accumulate(new - steps) + steps
    close = np.flatnonzero(row == row.min())
    return int(close[np.abs(close - len(piece)).argmin()])


def _parts(texts: list[str | None]):
    """Texts folded and grouped to about ``PART`` bytes; longer ones cut with an overlap that holds any match."""
    owner, base, part, size = [], [], [], 0
    for number, text in enumerate(texts):
        data = folded(text or "")
        for at in range(0, max(1, len(data)), PART):
            piece = data[at:at + PART + 2 * PIECE]
            owner.append(number)
            base.append(at)
            part.append(piece)
            size += len(piece)
            if size >= PART:
                yield owner, base, part
                owner, base, part, size = [], [], [], 0
    if part:
        yield owner, base, part


def benchmark_leaks(text, benchmark: DataFrame, item_col: str = "item_id", item_text_col: str = "text",
                    max_edits: float = 0.05, min_bytes: int = 40) -> Column:
    """Array column of the benchmark items found in ``text``: ``(item_id, start, end, edits)``.

    Positions count characters.  An item is found when a stretch of the text
    equals it but for ``max_edits`` edits a byte, upper and lower case A-Z and
    kinds of white space apart; items over ``PIECE`` bytes are found by any of
    their pieces.  Items under ``min_bytes``, or null, are too short to tell a
    leak from chance and are not looked for.  A null text has no leaks.
    Repeated items are found each.
    """
    spark = benchmark.sparkSession
    ship_package(spark)
    rows = benchmark.where(F.col(item_text_col).isNotNull()) \
                    .select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_BYTES)
    kind = f"array<struct<item_id {benchmark.schema[item_col].dataType.simpleString()}, start int, end int, edits int>>"
    found = F.array().cast(kind)
    for block in range(blocks):
        items = [tuple(r) for r in rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        found = F.concat(found, _leaks_of(spark.sparkContext.broadcast(items), kind, max_edits, min_bytes)(text))
    return found


def _leaks_of(items, kind: str, max_edits: float, min_bytes: int):
    built = []

    @pandas_udf(kind)
    def leaks(texts: pd.Series) -> pd.Series:
        if not built:
            built.append(Passages([text for _, text in items.value], max_edits, min_bytes))
        return pd.Series([[{"item_id": items.value[m.item][0], "start": _chars(text, m.start),
                            "end": _chars(text, m.end), "edits": m.edits} for m in matches]
                          for text, matches in zip(texts, built[0].find_all(texts))], dtype=object)

    return leaks


def _chars(text: str, position: int) -> int:
    """The character at a position in the UTF-8 form of a text."""
    return len(text.encode("utf-8", "replace")[:position].decode("utf-8", "ignore"))
