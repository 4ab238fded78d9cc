"""Reading log files as text: line endings, empty lines and numbering across file splits."""

import os
import tempfile

from logpulse.sources.files import read_text_lines


def test_line_endings_and_blank_lines(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    with open(os.path.join(folder, "a.log"), "wb") as f:
        f.write(b"a\r\nb\rc\n\nd")
    rows = read_text_lines(spark, folder).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "a"), (2, "b"), (3, "c"), (4, ""), (5, "d")]


def test_numbering_follows_file_order_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    expected = {}
    for name, n in (("big.log", 5000), ("small.log", 7)):
        lines = [f"{name} line {i:05d} " + "x" * (i % 13) for i in range(1, n + 1)]
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(lines) + "\n")
        expected[name] = lines
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_lines(spark, folder)
        got = {}
        for r in df.collect():
            got.setdefault(os.path.basename(r.file_name), {})[r.line_no] = r.line
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    for name, lines in expected.items():
        assert [got[name][i] for i in range(1, len(lines) + 1)] == lines
        assert len(got[name]) == len(lines)


def test_files_are_read_once(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    with open(os.path.join(folder, "a.log"), "w") as f:
        f.write("first\nsecond\n")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows which shuffles are used again
    try:
        plan = read_text_lines(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan text") == 1


def test_text_files_become_keyed_records(spark):
    from logpulse.plans.files import text_file_records

    folder = tempfile.mkdtemp(prefix="logs-")
    with open(os.path.join(folder, "a.log"), "w") as f:
        f.write("first\n\nthird\n")
    rows = text_file_records(spark, folder).orderBy("line_no").collect()
    assert [(r.key_hex, r.value) for r in rows] == [("00000001", "first"), ("00000002", ""), ("00000003", "third")]
