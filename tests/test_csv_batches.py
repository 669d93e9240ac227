"""CSV batch files whose headers differ."""

from newsloom.sources.batch_files import read_csv_batches


def test_columns_are_aligned_by_name_and_no_file_is_missed(spark, tmp_path):
    # Made-up batch files: other column orders, quoted newlines and quotes, a short row, odd counts, no rows.
    files = {"a.csv": 'title,link,score\n"Two\nlines, ""quoted""",x,3\nshort\n',
             "b c.csv": "score,title\nmany,NA\n,T\n12,é\n", "empty.csv": "", "header.csv": "title,link\n",
             "notes.txt": "title\nno batch\n"}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    got = read_csv_batches(spark, str(tmp_path)).select("file_name", "title", "link", "score", "summary").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        ("a.csv", 'Two\nlines, "quoted"', "x", 3, None), ("a.csv", "short", None, None, None),
        ("b c.csv", None, None, None, None), ("b c.csv", "T", None, None, None), ("b c.csv", "é", None, 12, None)], key=repr)
