"""Byte-level BPE encoding and decoding of text columns with a given rank file.

Texts are split by the tokenizer's pattern, and each distinct piece is encoded
once per task.  A recursive DuckDB query lays the tokens of each piece out by
position, joins neighbours with the merge table, contracts the leftmost pair of
lowest rank in each piece, and repeats until no piece has a pair left.
Decoding joins the ids that occur with the vocabulary and concatenates the bytes
in the order of their positions, a bounded number of ids at a time.

A piece has no fixed length: text without spaces is a single one.  The query
spends a step per merge, so a piece over ``LONG_PIECE`` bytes is contracted by
the same rule over a heap instead.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from newsloom.session import ship_package

#: Split pattern of the rank files; ``\s`` is spelled out as the Unicode property.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_PIECE = 128
#: Pieces contracted by one query, and encoded pieces a task remembers.
PIECES_PER_QUERY = 50_000
PIECES_KEPT = 500_000
#: Characters of text whose pieces, ids and bytes a task handles at a time, beyond a single longer text.
CHARS_AT_ONCE = 4_000_000
#: Token ids decoded by one query.
IDS_PER_QUERY = 1_000_000

CONTRACT = """
    WITH RECURSIVE words AS (
        SELECT piece, list(id ORDER BY pos) AS ids, false AS done FROM pieces GROUP BY piece
        UNION ALL
        SELECT piece,
               CASE WHEN best IS NULL THEN ids
                    ELSE ids[:best & 65535] || [(best >> 16)::INT] || ids[(best & 65535) + 3:] END,
               best IS NULL
        FROM words LEFT JOIN (
            -- the lowest rank in each word and, among its places, the leftmost
            SELECT piece, min((merged::BIGINT << 16) | pos) AS best
            FROM (
                SELECT piece, unnest(ids[:-2]) AS id, unnest(ids[2:]) AS next, unnest(range(len(ids) - 1)) AS pos
                FROM words WHERE NOT done
            ) JOIN merges ON first = id AND second = next
            GROUP BY piece
        ) USING (piece)
        WHERE NOT done
    )
    SELECT ids FROM words WHERE done ORDER BY piece
"""

DECODE = "SELECT id, bytes FROM ids JOIN vocabulary USING (id) ORDER BY id"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids, from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class ByteBPE:
    """Encoder and decoder of one rank table, with its DuckDB tables."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        pairs = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        self.merges = {(a, b): rank for a, b, rank in pairs}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": "", "memory_limit": "600MB"})
        first, second, merged = (np.array(x, dtype=np.int32) for x in zip(*pairs)) if pairs else [np.empty(0, np.int32)] * 3
        self._table("merges", pa.table({"first": first, "second": second, "merged": merged}))
        self._table("vocabulary", pa.table({"id": pa.array(list(ranks.values()), pa.int32()),
                                            "bytes": pa.array(list(ranks), pa.binary())}))

    def _table(self, name: str, rows: pa.Table) -> None:
        self.db.register("given", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _rows(self, query: str, view: str, rows: pa.Table) -> pa.Table:
        """What ``query`` returns over ``rows``, known to it as ``view``."""
        self.db.register(view, rows)
        found = self.db.sql(query).to_arrow_table()
        self.db.unregister(view)
        return found

    def _contract(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian numbers."""
        sizes = np.array([len(p) for p in pieces])
        ends = np.cumsum(sizes)
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        pos = np.arange(len(piece)) - (ends - sizes)[piece]
        ids = self._rows(CONTRACT, "pieces", pa.table(
            {"piece": piece, "pos": pos.astype(np.int32), "id": self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]}))
        ids = ids.column("ids").combine_chunks()
        return _cut(ids.values.to_numpy(zero_copy_only=False).astype("<i4").tobytes(), ids.offsets.to_numpy() * 4)

    def _contract_long(self, piece: bytes) -> bytes:
        """The rule of the query for one long piece: lowest rank first, then leftmost."""
        ids = [int(x) for x in self.bytes[np.frombuffer(piece, np.uint8)]]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(self.merges[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(heap)
        while heap:
            merged, i, a, b = heapq.heappop(heap)
            j = after[i]
            # An entry is out of date when either of its tokens has changed since.
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else len(ids)
                if right < len(ids) and (pair := (ids[left], ids[right])) in self.merges:
                    heapq.heappush(heap, (self.merges[pair], left, *pair))
        return np.array([x for x in ids if x >= 0], dtype="<i4").tobytes()

    def _learn(self, pieces: set[str]) -> None:
        if len(self.known) > PIECES_KEPT // 2:
            # Pieces still in use come back from the older half; the rest are forgotten.
            self.older, self.known = self.known, {}
        waiting = []
        for piece in pieces:
            if piece in self.known:
                continue
            if piece in self.older:
                self.known[piece] = self.older[piece]
                continue
            raw = piece.encode("utf-8", "replace")
            if raw in self.ranks:
                self.known[piece] = self.ranks[raw].to_bytes(4, "little")
            elif len(raw) > LONG_PIECE:
                self.known[piece] = self._contract_long(raw)
            else:
                waiting.append((piece, raw))
        # A query takes as many steps as its longest piece needs.
        waiting.sort(key=lambda w: len(w[1]))
        for at in range(0, len(waiting), PIECES_PER_QUERY):
            part = waiting[at:at + PIECES_PER_QUERY]
            self.known.update(zip((p for p, _ in part), self._contract([raw for _, raw in part])))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers; a null text is empty."""
        found, at = [], 0
        while at < len(texts):
            pieces, chars = [], 0
            while at < len(texts) and chars < CHARS_AT_ONCE:
                text = texts[at] or ""
                pieces.append(self.split(text))
                at, chars = at + 1, chars + len(text)
            self._learn(set().union(*pieces))
            found += [b"".join(map(self.known.__getitem__, p)) for p in pieces]
        return found

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Bytes of each text, text ``i`` being ``ids[offsets[i]:offsets[i + 1]]``."""
        found: list[list[bytes]] = [[] for _ in offsets[1:]]
        # A query takes a bounded number of ids, from several texts or from a stretch of one.
        for start in range(int(offsets[0]), int(offsets[-1]), IDS_PER_QUERY):
            stop = min(start + IDS_PER_QUERY, int(offsets[-1]))
            first = int(np.searchsorted(offsets, start, "right")) - 1
            last = int(np.searchsorted(offsets, stop, "left"))
            for text, raw in enumerate(self._decode(ids, np.clip(offsets[first:last + 1], start, stop)), first):
                found[text].append(raw)
        return [b"".join(parts) for parts in found]

    def _decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        ids = ids[offsets[0]:offsets[-1]]
        # Each id that occurs is joined once; its bytes are then laid out wherever it stands.
        occurring = np.unique(ids)
        found = self._rows(DECODE, "ids", pa.table({"id": occurring}))
        if len(found) != len(occurring):
            raise ValueError("an id is not in the vocabulary")
        parts = found.column("bytes").combine_chunks().cast(pa.large_binary()).take(pa.array(np.searchsorted(occurring, ids)))
        # The bytes of all tokens lie in one buffer, in order.
        starts, data = parts.buffers()[1:]
        edges = np.frombuffer(starts, np.int64)[parts.offset + offsets - offsets[0]]
        return [part.to_pybytes() if part else b"" for part in _cut(data, edges)]


def _cut(joined, offsets: np.ndarray) -> list:
    edges = offsets.tolist()
    return [joined[a:b] for a, b in zip(edges, edges[1:])]


class _PerTask:
    """Builds the tokenizer in the task that first asks for it; it goes when the task ends."""

    def __init__(self, ranks: Broadcast, pattern: str):
        self.ranks, self.pattern, self.built = ranks, pattern, None

    def __call__(self) -> ByteBPE:
        if self.built is None:
            self.built = ByteBPE(self.ranks.value, self.pattern)
        return self.built


class TokenizerColumns:
    """Column functions of one rank file, which is read once on the driver and shared with all tasks."""

    def __init__(self, spark: SparkSession, path: str | None = None, pattern: str = PATTERN):
        """``path`` defaults to the 50k byte-level ranks in the folder that ``TOKENIZER_DIR`` names."""
        ship_package(spark)
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        ranks = spark.sparkContext.broadcast(read_ranks(path))
        self._bpe = _PerTask(ranks, pattern)

    def encode(self, text) -> Column:
        """``array<int>`` of token ids; null and empty texts have none."""
        bpe = self._bpe

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                # Ids leave the task a few texts at a time.
                for at in range(0, len(texts), 500):
                    ids = bpe().encode(texts[at:at + 500].to_pylist())
                    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
                    yield pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), dtype="<i4"))

        return encode(text)

    def round_trip(self, text) -> Column:
        """Encode and decode in one pass: struct ``(n_tokens, ids_sha256, decoded_sha256)``.

        The digests are lower-case hex, of the ids as little-endian 32-bit
        numbers and of the decoded bytes.
        """
        bpe = self._bpe

        @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
        def report(texts: pa.Array) -> pa.Array:
            rows = []
            for at in range(0, len(texts), 500):
                ids = bpe().encode(texts[at:at + 500].to_pylist())
                offsets = np.cumsum([0] + [len(x) // 4 for x in ids])
                decoded = bpe().decode(np.frombuffer(b"".join(ids), "<i4"), offsets)
                rows += [(len(x) // 4, sha256(x).hexdigest(), sha256(y).hexdigest()) for x, y in zip(ids, decoded)]
            columns = zip(*rows) if rows else ([], [], [])
            kinds = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
            return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], list(kinds))

        return report(text)

    def decode(self, ids) -> Column:
        """``binary`` bytes of an ``array<int>`` of token ids; null for null."""
        bpe = self._bpe

        @arrow_udf("binary")
        def decode(arrays: pa.Array) -> pa.Array:
            found = []
            for at in range(0, len(arrays), 1000):
                part = arrays[at:at + 1000]
                filled = part.fill_null([]) if part.null_count else part
                raw = bpe().decode(filled.values.to_numpy(zero_copy_only=False), filled.offsets.to_numpy())
                found += [r if ok else None for r, ok in zip(raw, part.is_valid().to_pylist())]
            return pa.array(found, pa.binary())

        return decode(ids)


def packed_ids(ids) -> Column:
    """An ``array<int>`` of ids as little-endian 32-bit numbers in one ``binary``."""

    @arrow_udf("binary")
    def pack(arrays: pa.Array) -> pa.Array:
        values = arrays.values.to_numpy(zero_copy_only=False).astype("<i4").tobytes()
        return pa.array(_cut(values, arrays.offsets.to_numpy() * 4), pa.binary())

    return pack(F.coalesce(ids, F.array().cast("array<int>")))
