"""The topic table, merged stream state, and the run from text logs to views, with retries and restarts.

All lines and messages are made up for the tests.
"""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logpulse.sources.topic_table import TopicTable, header, header_value
from logpulse.streaming.analysis import LogAnalysis, result_topic
from logpulse.streaming.common import run_until_caught_up
from logpulse.streaming.seen import RecordCounts
from logpulse.streaming.state import MergedState, live_parts
from logpulse.streaming.system import analyse_folder
from logpulse.streaming.views import ViewUpdater

LINE = 'h1 - - [01/Mar/2026:10:00:00 {}] "GET /x HTTP/1.0" {} 100'


def _messages(spark, first, count):
    return spark.range(first, first + count).select(F.col("id").cast("string").alias("key"), F.concat(F.lit("v"), "id").alias("value"), "id")


def test_offsets_have_no_gaps_and_a_retried_write_adds_nothing(spark, tmp_path):
    topic = TopicTable(spark, str(tmp_path / "topic"), "t", partitions=3)
    assert topic.records().count() == 0
    for write_id, (first, count) in enumerate([(0, 20), (20, 0), (20, 31)]):
        for _ in range(2):
            topic.append(_messages(spark, first, count), write_id, by=["key"], order=["id"])
    rows = topic.records().collect()
    assert sorted(r.value for r in rows) == sorted(f"v{i}" for i in range(51))
    for p in {r.partition for r in rows}:
        mine = sorted((r.offset, int(r.value[1:])) for r in rows if r.partition == p)
        assert [o for o, _ in mine] == list(range(len(mine))) and [v for _, v in mine] == sorted(v for _, v in mine)


def test_headers_are_made_from_the_records_columns(spark, tmp_path):
    topic = TopicTable(spark, str(tmp_path / "topic"), "t", partitions=2)
    rows = _messages(spark, 0, 3).withColumn("source", F.when(F.col("id") > 0, F.concat(F.lit("file "), "id")))
    topic.append(rows, 0, by=["key"], order=["id"], headers=F.array(header("source", F.col("source"))))
    topic.append(rows, 1, by=["key"], order=["id"])
    found = topic.records().select("value", F.size("headers"), header_value("source")).collect()
    assert Counter(map(tuple, found)) == Counter([("v0", 1, None), ("v1", 1, "file 1"), ("v2", 1, "file 2"), ("v0", 0, None), ("v1", 0, None), ("v2", 0, None)])


def test_half_a_write_is_not_seen_and_is_replaced(spark, tmp_path):
    folder = str(tmp_path / "topic")
    topic = TopicTable(spark, folder, "t", partitions=2)
    topic.append(_messages(spark, 0, 5), 0, by=["key"], order=["id"])
    # What a job leaves that stops between the records and their end offsets.
    topic.written(0).limit(2).write.parquet(f"{folder}/records/write_id=1")
    assert topic.records().count() == 5
    topic.append(_messages(spark, 5, 4), 1, by=["key"], order=["id"])
    assert sorted(r.value for r in topic.records().collect()) == [f"v{i}" for i in range(9)]


@pytest.mark.parametrize("epoch", [0, 9, 10, 99, 1000, 123_456])
def test_state_lies_in_few_parts(epoch):
    parts = live_parts(epoch)
    assert len(parts) <= 9 * len(str(epoch + 1))
    assert [n for first, last in parts for n in (first, last + 1)] == sorted(n for first, last in parts for n in (first, last + 1))
    assert parts[0][0] == 0 and parts[-1][1] == epoch and all(a[1] + 1 == b[0] for a, b in zip(parts, parts[1:]))


def test_merged_state_over_restarts_and_retries(spark, tmp_path):
    folder = str(tmp_path / "state")

    def state():
        return MergedState(spark, folder, "k int, n bigint", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), base=3)

    kept = state()
    for epoch in range(28):
        if epoch in (9, 10, 26):
            # A new run, right after a merge and before one; it repeats the micro-batch that its predecessor may have finished.
            kept = state()
            kept.add(spark.range(1).selectExpr("0 as k", "99L as n"), epoch)
            kept = state()
        kept.add(spark.range(1).selectExpr(f"{epoch % 4} as k", f"{epoch}L as n"), epoch)
        if epoch in (8, 9, 17, 27):
            want = Counter()
            for e in range(epoch + 1):
                want[e % 4] += e
            assert {r.k: r.n for r in kept.after(epoch).groupBy("k").agg(F.sum("n").alias("n")).collect()} == dict(want)
    live = {f"{a}-{b}" for a, b in live_parts(27, 3)}
    assert live <= set(os.listdir(folder)) and len(os.listdir(folder)) < 20


def test_records_count_once_across_merges(spark, tmp_path):
    counted = RecordCounts(spark, str(tmp_path), "k string")
    for part in (counted.counts, counted.seen):
        part.base = 2
    for epoch in range(5):
        # Every micro-batch brings ten new records and all of the last one's again.
        rows = spark.range(max(0, 10 * epoch - 10), 10 * epoch + 10).selectExpr("'t' topic", "0 partition", "id * 7000 offset", "'a' k")
        assert sum(r.n for r in counted.add(rows, epoch).collect()) == 10
    assert sum(r.n for r in counted.after(4).collect()) == 50


def _log(folder, name, keys):
    path = folder / f"{name}.part"
    path.write_text("".join(LINE.format(tz, status) + end for (tz, status), end in zip(keys, ["\n", "\r\n"] * len(keys))) + "\nno log line\n")
    path.rename(folder / name)


class Stopped(Exception):
    """Stands for the loss of the machine that runs the job."""


def test_system_loses_and_repeats_no_line_when_stopped_midway(spark, tmp_path, monkeypatch):
    logs, folder = tmp_path / "logs", str(tmp_path / "run")
    logs.mkdir()
    keys = [("+0530", 503), ("-0400", 200), ("-0400", 503), ("-0400", 200)]

    def run():
        query, system = analyse_folder(spark, str(logs), folder, interval=None, max_files_per_trigger=1)
        query.awaitTermination()
        return system

    _log(logs, "a.log", keys)
    run()
    _log(logs, "b.log", keys[1:])
    _log(logs, "c.log", keys * 2)
    # The second run stops after publishing lines and messages, before the views are written.
    monkeypatch.setattr(ViewUpdater, "__call__", lambda *_: (_ for _ in ()).throw(Stopped()))
    with pytest.raises(Exception):
        run()
    monkeypatch.undo()
    system = run()
    want = Counter(keys + keys[1:] + keys * 2)
    assert {(r.tz, r.status): r.total for r in system.views.counts().collect()} == dict(want)
    published = system.topic.records()
    assert published.count() == sum(want.values()) + 6 == published.select("partition", "offset").distinct().count()
    board = {r.tz: r.total for r in system.views.views().where("view = 'top_503'").collect()}
    assert board == {"+0530": want["+0530", 503], "-0400": want["-0400", 503]}


def test_system_runs_at_an_interval_until_stopped(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    _log(logs, "a.log", [("-0400", 200)])
    query, system = analyse_folder(spark, str(logs), str(tmp_path / "run"))
    try:
        query.processAllAvailable()
        _log(logs, "b.log", [("-0400", 200)] * 3)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert [tuple(r)[:3] for r in system.views.counts().collect()] == [("-0400", 200, 4)]


def test_views_follow_a_published_result_topic(spark, tmp_path):
    results = result_topic(spark, str(tmp_path / "results"))
    analysis = LogAnalysis(spark, str(tmp_path / "state"), results, batch_col=None)
    views = ViewUpdater(spark, str(tmp_path / "views"))

    def batch(epoch, keys):
        rows = [("raw_access_logs", 0, 100 * epoch + i, b"", LINE.format(*key), None) for i, key in enumerate(keys)]
        analysis(spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value string, timestamp timestamp"), epoch)

    batch(0, [("-0400", 503), ("-0400", 503), ("+0100", 404)])
    run_until_caught_up(results.new_writes(), str(tmp_path / "checkpoint"), results.following(views))
    batch(1, [("-0400", 503), ("-0500", 503)])
    run_until_caught_up(results.new_writes(), str(tmp_path / "checkpoint"), results.following(views))
    assert {(r.view, r.tz, r.status, r.total, r.position) for r in views.views().collect()} == {
        ("counts", "-0400", 503, 3, None), ("counts", "+0100", 404, 1, None), ("counts", "-0500", 503, 1, None),
        ("top_503", "-0400", 503, 3, 1), ("top_503", "-0500", 503, 1, 2)}
