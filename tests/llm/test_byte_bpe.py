"""Byte-level BPE against the tiktoken library, and the exact round trip."""

import os
import random
import sys
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from newsloom.llm import byte_bpe as B


@pytest.fixture(scope="module")
def ranks():
    return B.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=B.PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    # Made-up texts: white space of all kinds, contractions, scripts without spaces, very long runs.
    rnd = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = ["", " ", "\n\n  x", "It's  we'll\tthey'd ", "  é ß ñ", "日本語のテキスト" * 60, "🙂🙃 a🙂", "a b c\x1cd\x85e",
             "<|endoftext|>", "a" * 5000, "".join(rnd.choice(letters) for _ in range(3000)), "0" * 700, " " * 900]
    texts += ["".join(rnd.choice(letters[:6] + "  '.,\n1é") for _ in range(rnd.randint(1, 400))) for _ in range(300)]
    return texts


def test_ids_equal_the_library_and_decode_to_the_text(ranks, library):
    bpe, texts = B.ByteBPE(ranks), odd_texts()
    encoded = [np.frombuffer(x, "<i4") for x in bpe.encode(texts)]
    assert [x.tolist() for x in encoded] == [library.encode_ordinary(t) for t in texts]
    offsets = np.cumsum([0] + [len(x) for x in encoded])
    assert bpe.decode(np.concatenate(encoded), offsets) == [t.encode() for t in texts]


def test_decoding_has_no_limit_on_ids():
    # 30 million ids in one query would need more memory than the database may take.
    bpe = B.ByteBPE({bytes([i]): i for i in range(256)})
    ids = np.arange(30_000_000, dtype=np.int32) % 251
    for offsets in (np.array([0, 0, len(ids), len(ids)]), np.arange(0, len(ids) + 1, 60_000)):
        assert bpe.decode(ids, offsets) == [ids[a:b].astype(np.uint8).tobytes() for a, b in zip(offsets, offsets[1:])]


def test_decoding_joins_each_id_once(monkeypatch):
    bpe, joined = B.ByteBPE({bytes([i]): i for i in range(256)}), []
    monkeypatch.setattr(bpe, "_rows", lambda query, view, rows, ask=bpe._rows: joined.append(len(rows)) or ask(query, view, rows))
    ids = np.arange(6_000, dtype=np.int32) % 3 + 97
    assert bpe.decode(ids, np.array([0, 1, 1, 6_000])) == [b"a", b"", b"bca" * 1_999 + b"bc"]
    assert joined == [3]
    with pytest.raises(ValueError):
        bpe.decode(np.array([97, 256], np.int32), np.array([0, 2]))


def test_long_pieces_follow_the_same_rule(ranks, monkeypatch):
    rnd = random.Random(6)
    pieces = [bytes(rnd.choice(b"abcehinorst") for _ in range(n)) for n in range(2, 120)] + [b"a" * n for n in range(2, 40)]
    bpe = B.ByteBPE(ranks)
    assert bpe._contract(pieces) == [bpe._contract_long(p) for p in pieces]


def test_every_character_splits_as_in_the_library(ranks, library):
    step = 7
    texts = [f"a{chr(c)} {chr(c)}1{chr(c)}{chr(c)}b" for c in range(0, sys.maxunicode, step) if not 0xD800 <= c < 0xE000]
    got = B.ByteBPE(ranks).encode(texts)
    assert [np.frombuffer(x, "<i4").tolist() for x in got] == library.encode_ordinary_batch(texts)


def test_columns(spark, library):
    texts = [None, "", *odd_texts(), "again", "again"]
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    columns = B.TokenizerColumns(spark)
    ids = docs.withColumn("ids", columns.encode("text"))
    rows = ids.select("doc_id", "ids", columns.decode("ids").alias("raw"), B.packed_ids("ids").alias("packed")).collect()
    for r in rows:
        want = library.encode_ordinary(texts[r.doc_id] or "")
        assert r.ids == want and bytes(r.raw) == (texts[r.doc_id] or "").encode()
        assert np.frombuffer(r.packed, "<i4").tolist() == want
    for r in docs.select("doc_id", columns.round_trip("text").alias("r")).collect():
        want = np.array(library.encode_ordinary(texts[r.doc_id] or ""), "<i4")
        assert tuple(r.r) == (len(want), sha256(want.tobytes()).hexdigest(),
                              sha256((texts[r.doc_id] or "").encode()).hexdigest())
    assert docs.limit(0).select(columns.encode("text"), columns.round_trip("text")).collect() == []
    nothing = spark.createDataFrame([(None,)], "ids array<int>")
    assert nothing.select(columns.decode("ids")).first()[0] is None
