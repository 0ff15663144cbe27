"""Drop folders on disk read into the listing and line tables (the files are made up for the test)."""

from __future__ import annotations
from wardbook.sources.folders import read_drop_lines


def test_tasks_that_share_a_file_number_its_lines_alike(spark, tmp_path):
    day = tmp_path / "inbox" / "s" / "2024-01-10"
    day.mkdir(parents=True)
    texts = {name: [f"{name} {i} " + "é" * (i % 50) for i in range(3_000)] for name in ("a.csv", "b.csv")}
    for name, lines in texts.items():
        (day / name).write_text("\r\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = read_drop_lines(spark, str(tmp_path / "inbox"))
        assert spark.read.text(str(day)).rdd.getNumPartitions() > 10
        got = {(r.file_path.rpartition("/")[2], r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(name, i + 1): line for name, lines in texts.items() for i, line in enumerate(lines)}
