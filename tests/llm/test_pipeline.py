"""The corpus pipeline end to end on made-up documents."""

import os

import numpy as np
import tiktoken

import corpus_pipeline
from newsloom.llm.byte_bpe import PATTERN, read_ranks


def test_every_stage_takes_effect(spark, tmp_path):
    # Made-up documents: one defect each, and clean ones that must come through unchanged.
    rnd = np.random.default_rng(7)
    vocabulary = ["".join(rnd.choice(list("abdeiklmnorstu"), rnd.integers(2, 9))) for _ in range(400)]

    def prose(n):
        return "\n".join(" ".join(rnd.choice(vocabulary, 12)) for _ in range(n))

    clean = {i: prose(8) for i in range(20)}
    item, notice = prose(1) + " benchmark question", "This shared notice stands in many documents."
    near = prose(60)
    docs = {**clean, 20: None, 21: "12 34 -- 56", 22: prose(4) + "\n" + notice, 23: prose(4) + "\n" + notice,
            24: near, 25: " ".join(near.split("\n")) + " end", 26: prose(3) + " " + item + " " + prose(3), 27: clean[3]}
    spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in docs.items()],
                          "doc_id long, text string, lang string, source string, n_chars long") \
         .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    left = {r.doc_id: library.decode(r.ids) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert left == {**clean, 22: docs[22], 23: docs[23].removesuffix("\n" + notice), 24: near}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long") \
         .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_documents_without_an_id_are_no_near_duplicates(spark):
    docs = spark.createDataFrame([(None, "words of its own that stand here"), (1, "quite another text with words"),
                                  (2, "quite another text with words"), (None, "quite another text with words")],
                                 "doc_id long, text string")
    got = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([tuple(r) for r in docs.collect() if r.doc_id != 2], key=str)
