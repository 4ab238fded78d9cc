"""Jobs on tables that are folders of files, repeated loads and lines that are not UTF-8."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logpulse.functions.parsing import PARSED_FIELDS
from logpulse.operators.requests import with_parsed
from logpulse.plans import loads
from logpulse.plans.loads import load_parsed_requests
from logpulse.streaming import analysis, board, landing, views


@pytest.fixture(scope="module")
def folder_tables(spark, sf_dir, tmp_path_factory):
    """The tables of sf_dir as folders of several files."""
    out = str(tmp_path_factory.mktemp("tables"))
    for name in ("raw_log_records", "result_records"):
        spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet")).repartition(4, "partition", "offset").write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", [analysis.log_stream_analysis, board.live_top_503_board, landing.raw_topic_landing,
                                 views.result_views_stream, views.latest_counts_upsert])
def test_streams_read_folder_tables(spark, sf_dir, folder_tables, job):
    assert sorted(map(str, job(spark, folder_tables).collect())) == sorted(map(str, job(spark, sf_dir).collect()))


def test_repeated_and_partial_loads_keep_every_record_once(spark, sf_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(sf_dir, "raw_log_records.parquet"))
    half = raw.where("offset % 2 = 0")
    for name, loads in (("all", [raw]), ("slices", [half, raw.where("offset % 2 = 1"), half, raw])):
        for rows in loads:
            load_parsed_requests(rows, str(tmp_path / name / "requests"), str(tmp_path / name / "quarantine"))
    for table in ("requests", "quarantine"):
        once, sliced = (spark.read.parquet(str(tmp_path / name / table)) for name in ("all", "slices"))
        assert once.count() == sliced.count() == sliced.select("topic", "partition", "offset").distinct().count() > 0


def test_load_removes_copies_before_parsing(spark, tmp_path, monkeypatch):
    # Made-up records: a valid line landed twice, one sent again, and lines that are missing, empty or malformed.
    line = 'h - - [02/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 1'
    at = dt.datetime(2026, 3, 2, 10)
    rows = [("raw_access_logs", 0, i, value, at) for i, value in enumerate([line, line, None, "", "no log line"])]
    raw = spark.createDataFrame(rows + rows[:1] + rows[2:3], "topic string, partition int, offset long, value string, timestamp timestamp")
    shuffled = []
    monkeypatch.setattr(loads, "distinct_records", lambda df: shuffled.append(df.columns) or df.distinct())
    load_parsed_requests(raw, str(tmp_path / "requests"), str(tmp_path / "quarantine"))
    assert shuffled == [["topic", "partition", "offset", "arrival_day", "value"]]
    assert sorted(r.offset for r in spark.read.parquet(str(tmp_path / "requests")).where("path = '/a'").collect()) == [0, 1]
    rejects = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert sorted((r.offset, r.value) for r in rejects) == [(2, None), (3, ""), (4, "no log line")]


def test_latin_1_line_parses(spark):
    # A made-up line with one byte that is not UTF-8 in its path.
    line = b'h.example - - [02/Mar/2026:10:00:00 -0500] "GET /caf\xe9 HTTP/1.1" 200 12'
    rows = spark.createDataFrame([(line,)], "b binary").select(F.col("b").cast("string").alias("value"))
    row = with_parsed(rows).select("is_valid", *PARSED_FIELDS).first()
    assert row.is_valid and row.path == "/caf�" and row.bytes == 12
