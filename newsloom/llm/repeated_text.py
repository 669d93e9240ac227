"""Passages that repeat across documents, found with enhanced suffix arrays.

A passage of ``min_bytes`` that occurs in two documents is removed from all but
the first.  The corpus has no single suffix array; it is dealt out so that equal
passages meet:

1. Every window of ``min_bytes`` is keyed by the smallest hash of its q-grams,
   which depends on nothing but the window.  Neighbouring windows mostly have
   the same key and travel together as one strip of text.
2. Keys found in one document only can hold no repeat.  The others are marked
   in a bitmap of fixed size; a wrong mark costs time, never a result.  A
   second bitmap marks the keys that very many different strips have, as around
   a common phrase.  Those strips are broken into single windows, each with a
   key of its own, so that no task gets them all.
3. Equal strips are merged into one with its first document.  The strips of a
   task become a suffix array with common-prefix lengths.  A stack scan walks
   the tree of its intervals and reports each maximal repeat, one that cannot
   be extended to either side, with all its occurrences.
4. Every document that holds a strip looks up which parts of it occur in an
   earlier document.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from newsloom.session import ship_package, stored

Q = 16
#: Windows in a strip at most, which bounds the suffixes that are sorted.
STRIP = 64
#: One in so many different strips marks its key as crowded, whatever else has the key.  Ten times as many
#: strips of one key fit into a task, and hardly ever stay together.
CROWD = 4096
#: Bits in each bitmap of keys: 32 MB, whatever the size of the corpus.
MARKS = 1 << 28
#: Bits of the bitmaps that one task puts together.
PAGE = 1 << 20
#: The bits of a key by which documents are found to share it.
KEY = (1 << 38) - 1
#: Bytes of text cut into strips at a time, unless a single text has more.
AT_ONCE = 60_000
#: Bytes of strips in one suffix array, unless a single key has more.
TOGETHER = 1_000_000


def strips(texts: list[bytes], min_bytes: int) -> tuple[np.ndarray, ...]:
    """``(text, key, start, end, crowd)`` of the strips that hold all windows of ``min_bytes`` between them.

    ``crowd`` depends on the text of the strip alone and is true for one text in :data:`CROWD`.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    begin, windows = np.cumsum(sizes) - sizes, np.maximum(sizes - min_bytes + 1, 0)
    if not windows.any():
        return *(np.empty(0, np.int64) for _ in range(4)), np.empty(0, bool)
    raw = np.frombuffer(b"".join(texts), np.uint8)
    words = np.lib.stride_tricks.as_strided(raw[:8].view("<u8"), (len(raw) - 7,), (1,))
    least = words[:len(raw) - Q + 1] * np.uint64(0x9E3779B97F4A7C15) ^ words[Q - 8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    least ^= least >> np.uint64(32)
    least *= np.uint64(0xD6E8FEB86659FD93)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(least)])
    width, reach = min_bytes - Q + 1, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:])
    # Strips also end with the last window of a text; what follows up to the next text is left out.
    turns = np.ones(len(raw) + 1, bool)
    turns[1:len(least)] = least[1:] != least[:-1]
    turns[begin] = turns[begin + windows] = True
    edges = np.flatnonzero(turns[:len(least)])
    lengths = np.diff(np.append(edges, len(least)))
    text = np.searchsorted(begin, edges, side="right") - 1
    inside = edges < (begin + windows)[text]
    edges, lengths, text = edges[inside], lengths[inside], text[inside]
    pieces = -(-lengths // STRIP)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts, text = np.repeat(edges, pieces) + nth * STRIP, np.repeat(text, pieces)
    ends = starts + np.minimum(np.repeat(lengths, pieces) - nth * STRIP, STRIP) + min_bytes - 1
    whole = sums[ends - Q + 1] - sums[starts]
    whole = (whole ^ whole >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return text, least[starts].view(np.int64), starts - begin[text], ends - begin[text], whole % np.uint64(CROWD) == 0


def encoded(texts: pd.Series) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 in groups of about :data:`AT_ONCE` bytes, each with the number of its first text."""
    first, group, size = 0, [], 0
    for number, text in enumerate(texts):
        group.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(group[-1])
        if size >= AT_ONCE:
            yield first, group
            first, group, size = number + 1, [], 0
    if group:
        yield first, group


def suffix_array(data: np.ndarray, left: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of their suffixes, and the prefix each shares with the one before.

    ``left[i]`` is the number of bytes from ``i`` to the end of its text.
    """
    width = int(left[starts].max(initial=1))
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    suffixes[np.arange(width) >= left[starts][:, None]] = 0
    at = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes, order = suffixes[at], starts[at]
    differ = suffixes[1:] != suffixes[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, np.concatenate([[0], np.minimum(shared, np.minimum(left[order[1:]], left[order[:-1]]))])[:len(order)]


def with_partner(data: np.ndarray, starts: np.ndarray, min_bytes: int) -> np.ndarray:
    """Those of ``starts`` whose next ``min_bytes`` occur at another of them too, and hardly any others."""
    if not len(starts):
        return starts
    words = np.lib.stride_tricks.as_strided(data[:8].view("<u8"), (len(data) - 7,), (1,)) * np.uint64(0x9E3779B97F4A7C15)
    words ^= words >> np.uint64(32)
    words *= np.uint64(0xD6E8FEB86659FD93)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words)])
    windows = sums[starts + min_bytes - 7] - sums[starts]
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    return starts[np.sort(order[np.append(same, False) | np.append(False, same)])]


def maximal_repeats(texts: list[bytes], first: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """All occurrences of all maximal repeats: ``(text, start, length, first document of the group)``."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    begin = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    left = (begin + sizes)[owner] - np.arange(len(data))
    order, shared = suffix_array(data, left, with_partner(data, np.flatnonzero(left >= min_bytes), min_bytes))
    # What precedes each suffix; the start of a text can be extended by nothing.
    before = np.where(order == begin[owner[order]], -1, data[order - 1].astype(np.int64))
    turns = np.cumsum(np.concatenate([[0], (before[1:] != before[:-1]) | (before[1:] < 0)]))
    doc = first[owner[order]]
    lows, highs, lengths = [], [], []
    # Runs of suffixes that share min_bytes; between them the array has no repeat.
    inside = np.flatnonzero(shared >= min_bytes)
    stack: list[tuple[int, int]] = []
    last = -2
    for at, length in zip(inside.tolist(), shared[inside].tolist()):
        low = at - 1
        if at != last + 1:
            while stack:
                size, low_ = stack.pop()
                lows.append(low_)
                highs.append(last)
                lengths.append(size)
        while stack and stack[-1][0] > length:
            size, low = stack.pop()
            lows.append(low)
            highs.append(at - 1)
            lengths.append(size)
        if not stack or stack[-1][0] < length:
            stack.append((length, low))
        last = at
    while stack:
        size, low = stack.pop()
        lows.append(low)
        highs.append(last)
        lengths.append(size)
    low, high, length = (np.array(x, dtype=np.int64) for x in (lows, highs, lengths))
    diverse = (turns[high] > turns[low]) | (before[low] < 0) if len(low) else np.empty(0, bool)
    low, high, length = low[diverse], high[diverse], length[diverse]
    members = high - low + 1
    slot = np.repeat(low, members) + np.arange(members.sum()) - np.repeat(np.cumsum(members) - members, members)
    edges = np.stack([low, high + 1], axis=1).ravel()
    least = np.minimum.reduceat(np.append(doc, doc.max(initial=0)), edges)[::2] if len(low) else low
    at = order[slot]
    return owner[at], at - begin[owner[at]], np.repeat(length, members), np.repeat(least, members)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one each, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _packed_keys(texts: pd.Series, min_bytes: int) -> pd.DataFrame:
    """``(page, keys)``: the keys of a batch of texts, five bytes each, by the page of the bitmaps they belong to.

    A key is cut to 38 bits; two more tell whether several texts of the batch
    have it and whether one of its strips marks it as crowded.
    """
    seen, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for first, group in encoded(texts):
        text, keys, _, _, crowd = strips(group, min_bytes)
        seen.append((keys.view(np.uint64) & np.uint64(KEY)) << np.uint64(1) | crowd)
        owners.append(text + first)
    marked, text = np.concatenate(seen), np.concatenate(owners)
    order = np.argsort(marked)
    short, crowd, text = marked[order] >> np.uint64(1), marked[order] & np.uint64(1), text[order]
    edges = np.flatnonzero(np.concatenate([[True], short[1:] != short[:-1]]))[:len(short)]
    if not len(edges):
        return pd.DataFrame({"page": [], "keys": []})
    several = np.minimum.reduceat(text, edges) != np.maximum.reduceat(text, edges)
    packed = short[edges] << np.uint64(2) | np.maximum.reduceat(crowd, edges) << np.uint64(1) | several
    page = ((short[edges] & np.uint64(MARKS - 1)) // np.uint64(PAGE)).astype(np.int64)
    packed = packed[(order := np.argsort(page, kind="stable"))]
    pages, starts = np.unique(page[order], return_index=True)
    parts = np.split(packed, starts[1:])
    return pd.DataFrame({"page": pages, "keys": [p.astype("<u4").tobytes() + (p >> np.uint64(32)).astype(np.uint8).tobytes()
                                                 for p in parts]})


def _page(rows: pd.DataFrame) -> pd.DataFrame:
    """One page of both bitmaps, compressed: keys of several texts, and the crowded ones among them."""
    found = []
    for raw in rows["keys"]:
        low = np.frombuffer(raw, "<u4", len(raw) // 5).astype(np.uint64)
        found.append(low | np.frombuffer(raw, np.uint8, len(low), len(low) * 4).astype(np.uint64) << np.uint64(32))
    packed = np.sort(np.concatenate(found))
    key = packed >> np.uint64(2)
    edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    shared = (np.diff(np.append(edges, len(key))) > 1) | (np.bitwise_or.reduceat(packed, edges) & np.uint64(1) > 0)
    crowded = shared & (np.bitwise_or.reduceat(packed, edges) & np.uint64(2) > 0)
    slots = (key[edges] % np.uint64(PAGE)).astype(np.int64)
    marks = np.zeros((2, PAGE), bool)
    marks[0, slots[shared]] = marks[1, slots[crowded]] = True
    return pd.DataFrame({"page": [rows["page"].iloc[0]],
                         "marks": [zlib.compress(np.packbits(marks, axis=1, bitorder="little").tobytes(), 1)]})


def _held_strips(batch: pd.DataFrame, min_bytes: int, marks: np.ndarray) -> pd.DataFrame:
    """``(id, version, start, key, strip)`` of all strips with a marked key.

    Those with a crowded key come as single windows, and these as digests
    shorter than any text.
    """
    owners, starts_, keys_, held = [], [], [], []
    for first, group in encoded(batch["text"]):
        text, keys, starts, ends, _ = strips(group, min_bytes)
        slot = _slots(keys)
        shared, crowded = (marks[:, slot >> 3] >> (slot & 7) & 1).astype(bool)
        chosen = np.flatnonzero(shared & ~crowded)
        held += [group[t][a:b] for t, a, b in zip(text[chosen].tolist(), starts[chosen].tolist(), ends[chosen].tolist())]
        begin, windows = starts[crowded], (ends - starts)[crowded] - min_bytes + 1
        single = np.repeat(begin - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        own = np.repeat(text[crowded], windows)
        digests = [xxhash.xxh3_128_digest(group[t][a:a + min_bytes])[:Q - 1] for t, a in zip(own.tolist(), single.tolist())]
        held += digests
        owners += [text[chosen] + first, own + first]
        starts_ += [starts[chosen], single]
        keys_ += [keys[chosen], np.array([int.from_bytes(d[:8], "little", signed=True) for d in digests], np.int64)]
    owner = np.concatenate(owners)
    return pd.DataFrame({"id": batch["id"].to_numpy()[owner], "version": batch["version"].to_numpy()[owner],
                         "start": np.concatenate(starts_), "key": np.concatenate(keys_), "strip": pd.Series(held, dtype=object)})


def _merged_strips(rows: pd.DataFrame) -> pd.DataFrame:
    """Equal strips as one row each, with the first and last document that holds them."""
    groups = rows.groupby("strip", sort=False).agg(key=("key", "first"), first=("first", "min"), last=("last", "max"))
    return groups.reset_index()[["key", "strip", "first", "last"]]


def _lengths(rows: pd.DataFrame) -> np.ndarray:
    return np.fromiter(map(len, rows["strip"]), np.int64, len(rows))


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) % np.uint64(MARKS)).astype(np.int64)


def _repeats(batches: Iterator[pd.DataFrame], min_bytes: int) -> Iterator[pd.DataFrame]:
    """Parts of strips that a document has after another one; rows come sorted by key."""

    def found(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        rows = _merged_strips(rows)
        single = _lengths(rows) < Q
        if single.any():
            yield found_windows(rows[single])
        if not single.all():
            yield found_in_texts(rows[~single])

    def found_windows(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows["first"] < rows["last"]]
        return pd.DataFrame({"digest": rows["strip"].map(xxhash.xxh3_128_digest), "from": 0, "to": min_bytes,
                             "least": rows["first"]})

    def found_in_texts(rows: pd.DataFrame) -> pd.DataFrame:
        texts, first = rows["strip"].tolist(), rows["first"].to_numpy()
        # A strip alone with its key has no other text to share a window with.
        met = np.flatnonzero(rows["key"].duplicated(keep=False))
        text, start, length, least = maximal_repeats([texts[i] for i in met], first[met], min_bytes)
        text = met[text]
        # The first document of every window; runs with the same one become a span.
        sizes = np.array([len(t) for t in texts]) - min_bytes + 1
        begin = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(texts)), sizes)
        earliest, windows = first[owner], length - min_bytes + 1
        at = np.repeat(begin[text] + start - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        np.minimum.at(earliest, at, np.repeat(least, windows))
        edges = np.flatnonzero(np.concatenate([[True], (earliest[1:] != earliest[:-1]) | (owner[1:] != owner[:-1])]))
        ends = np.append(edges[1:], len(owner))
        held = earliest[edges] < rows["last"].to_numpy()[owner[edges]]
        edges, ends = edges[held], ends[held]
        own = owner[edges]
        return pd.DataFrame({"digest": [xxhash.xxh3_128_digest(texts[i]) for i in own.tolist()], "from": edges - begin[own],
                             "to": ends - begin[own] + min_bytes - 1, "least": earliest[edges]})

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += _lengths(batch).sum()
        if size >= TOGETHER:
            rows = pd.concat(waiting, ignore_index=True)
            # The strips of the last key may go on in the next batch.
            whole = rows["key"] != rows["key"].iloc[-1]
            if whole.any():
                yield from found(rows[whole])
            waiting = [_merged_strips(rows[~whole])]
            size = _lengths(waiting[0]).sum()
    if waiting:
        rows = pd.concat(waiting, ignore_index=True)
        if len(rows):
            yield from found(rows)


def versions(id_col: str, text_col: str) -> list[Column]:
    """``id, version, text``; the version tells apart different texts under one id."""
    return [F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text")]


def marked_strips(rows: DataFrame, min_bytes: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function from batches of :func:`versions` to their strips that may repeat in another document of ``rows``."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _packed_keys(batch["text"], min_bytes)

    # Rows with the same id count as different texts here; keys marked for nothing cost time only.
    pages = rows.select("text").mapInPandas(keys, "page long, keys binary").groupBy("page") \
                .applyInPandas(_page, "page long, marks binary")
    sent = rows.sparkSession.sparkContext.broadcast([tuple(r) for r in pages.collect()])

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marked = np.zeros((2, MARKS // 8), np.uint8)
        for page, marks in sent.value:
            marked[:, page * PAGE // 8:(page + 1) * PAGE // 8] = np.frombuffer(zlib.decompress(marks), np.uint8).reshape(2, -1)
        for batch in batches:
            for at in range(0, len(batch), 2000):
                yield _held_strips(batch[at:at + 2000], min_bytes, marked)

    return held


def dealt_strips(rows: DataFrame, held: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> DataFrame:
    """``(key, strip, first, last)``: strips with the documents that hold them; equal keys must meet."""

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Merging before the shuffle leaves one row a batch of a passage that very many documents have.
        for found in held(batches):
            yield _merged_strips(found.assign(first=found["id"], last=found["id"]))

    return rows.mapInPandas(distinct, "key long, strip binary, first long, last long")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 50) -> DataFrame:
    """``(id, version, spans)``: the byte ranges of each document that repeat passages of earlier ones.

    Covers every byte of every ``min_bytes`` long string that also starts in a
    document with a smaller id.  Documents without such bytes have no row.
    Rows without an id are not compared; ids are integers.  Different texts
    under one id are one document and have a row each.
    """
    if min_bytes < Q:
        raise ValueError(f"min_bytes must be at least {Q}")
    ship_package(docs.sparkSession)
    rows = docs.where(F.col(id_col).isNotNull()).select(*versions(id_col, text_col))
    held = marked_strips(rows, min_bytes)

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in held(batches):
            yield found[["id", "version", "start"]].assign(digest=list(map(xxhash.xxh3_128_digest, found["strip"])))

    # Stored, so that the shuffled strips are off the disks before the documents travel.
    parts = stored(dealt_strips(rows, held).repartition("key").sortWithinPartitions("key")
                   .mapInPandas(lambda batches: _repeats(batches, min_bytes),
                                "digest binary, `from` int, `to` int, least long"), "repeats")
    spans = rows.mapInPandas(places, "id long, version long, start int, digest binary").join(parts, "digest") \
                .where(F.col("id") > F.col("least")) \
                .select("id", "version", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end")) \
                .groupBy("id", "version").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    # Stored too, so that the places of all strips are gone before whole texts are shuffled.
    return stored(spans, "repeated-spans")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 50) -> DataFrame:
    """One row per document: ``(<id_col>, n_bytes, n_removed, n_spans, kept)``.

    ``kept`` holds the remaining bytes, which may cut a character in two;
    ``n_spans`` counts the separate stretches removed.  A null text is empty.
    Rows with the same id are one document, and each loses its own repeats.
    """

    @pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            data, at, kept = (text or "").encode("utf-8", "surrogatepass"), 0, []
            gone = merged([(s["start"], s["end"]) for s in found]) if found is not None else []
            for start, end in gone:
                kept.append(data[at:start])
                at = end
            kept.append(data[at:])
            rest = b"".join(kept)
            out.append((len(data), len(data) - len(rest), len(gone), rest))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    spans = repeated_spans(docs, id_col, text_col, min_bytes)
    rows = docs.select(F.col(id_col).alias("own_id"), *versions(id_col, text_col))
    return rows.join(spans, ["id", "version"], "left").select(F.col("own_id").alias(id_col), cut("text", "spans").alias("c")) \
               .select(id_col, "c.*")
