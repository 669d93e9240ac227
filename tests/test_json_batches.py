"""JSON batch files: odd counts keep their rows, unreadable files are reported."""

import json
import os

from newsloom.sources.batch_files import read_json_batches


def test_unreadable_files_are_reported_and_odd_counts_are_null(spark, tmp_path):
    # Made-up batch files, one of them cut off.
    for folder, name, text in [
        ("rss", "all_sources_2025-11-01.json", json.dumps([{"title": "é", "score": 3}, {"title": "b", "score": "many"}])),
        ("reddit", "all_sources_2025-11-01_1200.json", '[{"title": "c"'), ("rss", "all_sources_2025-11-02.json", "[]")]:
        os.makedirs(tmp_path / "in" / folder, exist_ok=True)
        (tmp_path / "in" / folder / name).write_text(text, encoding="utf-8")
    report = str(tmp_path / "skipped")
    rows = read_json_batches(spark, str(tmp_path / "in"), "2025-11-01", report)
    assert [(r.source_file, r.title, r.score) for r in rows.orderBy("title").collect()] == [
        ("all_sources_2025-11-01.json", "b", None), ("all_sources_2025-11-01.json", "é", 3)]
    assert [r.source_file for r in spark.read.parquet(report).collect()] == ["all_sources_2025-11-01_1200.json"]
