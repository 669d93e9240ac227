"""Files read back as written, rewritten runs, and long chains of similar titles."""
from newsloom.plans.similarity import similar_groups
from newsloom.sources import batch_files


def test_csv_keeps_empty_strings_and_nulls_apart(spark, tmp_path):
    # Made-up values that CSV treats specially.
    rows = [("", None, 1), (None, "", 2), ('"', "a,b\nc", None), (" x ", "\\", 4), ('""', "é", 5), (None, None, None)]
    df = spark.createDataFrame(rows, "a string, b string, n long")
    batch_files.write_csv(df, str(tmp_path / "t"))
    back = batch_files.read_csv(spark, str(tmp_path / "t"), df.schema)
    assert sorted(map(repr, (tuple(r) for r in back.collect()))) == sorted(map(repr, rows))


def test_a_chain_of_similar_titles_is_one_group(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    line = "".join(letters[i * i * 7 % 26] + letters[i * 11 % 26] + letters[(i * i + i) // 3 % 26] for i in range(220))
    chain = [(f"{i:04d}", line[3 * i:3 * i + 60]) for i in range(150)]
    got = similar_groups(spark.createDataFrame(chain, "content_hash string, title string")).collect()
    assert {(r.group_id, r["size"]) for r in got} == {("0000", 150)}
