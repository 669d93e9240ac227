"""Line deduplication against a plain two-pass version."""

import random

from newsloom.llm.line_dedup import dedup_lines

SPACE = " \t\n\v\f\r"


def plain(rows, min_chars=10):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_equals_plain_version(spark):
    rnd = random.Random(3)
    pool = ["Shared line number one", "  shared LINE number one\t", "short", "ééééééééé", "éééééééééé", "Éééééééééé",
            " padded with no-break space", "padded with no-break space", "", "x" * 5000, "trailing\r", "trailing  ok\r"]
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, "Shared line number one\nShared line number one")]
    rows += [(i, "\n".join(rnd.choice(pool + [f"own line of document {i}"]) for _ in range(rnd.randint(1, 12))))
             for i in range(5, 80)]
    # Columns named like the ones the operator adds or uses.
    docs = spark.createDataFrame([(i, t, 7, "k", 1) for i, t in rows],
                                 "doc_id long, text string, n_lines int, key string, id int")
    got = dedup_lines(docs)
    assert got.columns == ["doc_id", "text", "key", "id", "n_lines", "n_dropped"]
    assert sorted((r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in got.collect()) == plain(rows)


def test_null_ids_repeated_rows_and_empty_table(spark):
    line = "a line that is long enough"
    docs = spark.createDataFrame([(None, line), (5, line), (5, line), (6, line)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text, r.n_dropped) for r in dedup_lines(docs).collect())
    assert got == [(0, line, 0), (5, line, 0), (5, line, 0), (6, "", 1)]
    assert dedup_lines(docs.limit(0)).collect() == []


def test_higher_threshold(spark):
    docs = spark.createDataFrame([(1, "found in two documents"), (2, "found in two documents\nfound in all of them"),
                                  (3, "found in all of them"), (4, "found in all of them")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in dedup_lines(docs, min_docs=3).collect()}
    assert got == {1: "found in two documents", 2: "found in two documents\nfound in all of them", 3: "", 4: ""}


def test_different_texts_under_one_id_lose_their_own_lines(spark):
    docs = spark.createDataFrame([(1, "a line that two documents share"), (2, "a line that two documents share\nand more"),
                                  (2, "a line of its own\nand more")], "doc_id long, text string")
    got = sorted((r.doc_id, r.text, r.n_dropped) for r in dedup_lines(docs).collect())
    assert got == [(1, "a line that two documents share", 0), (2, "a line of its own\nand more", 0), (2, "and more", 1)]
