"""Streaming jobs on small made-up micro-batches: exact messages per batch, restarts
that neither lose nor repeat work, and streams that end equal to their batch forms."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logpulse import schemas
from logpulse.plans import counts, files
from logpulse.plans.files import published_lines
from logpulse.sources.tables import result_records
from logpulse.sources.topic_table import TopicTable
from logpulse.streaming.analysis import LogAnalysis, current_messages, result_topic
from logpulse.streaming.board import BoardWriter
from logpulse.streaming.common import run_until_caught_up, start_stream, table_stream
from logpulse.streaming.ingest import watch_folder
from logpulse.streaming.landing import land_raw_topic
from logpulse.streaming.views import ViewUpdater
from logpulse.testing.compare import normalize

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
RAW_ARROW = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                       ("key", pa.binary()), ("value", pa.string()), ("timestamp", pa.timestamp("us", tz="UTC")),
                       ("batch_id", pa.int64())])


def _line(tz, status):
    # A made-up access-log line for the given offset and status.
    return f'h1 - - [01/Mar/2026:10:00:00 {tz}] "GET /x HTTP/1.0" {status} 100'


class RawFolder:
    """A folder of raw-topic batch files with increasing modification times."""

    def __init__(self):
        self.path = tempfile.mkdtemp(prefix="raw-")
        self.offset = 0
        self.n = 0

    def add(self, batch_id, lines, copies=1):
        rows = []
        for line in lines:
            rows.append(("raw_access_logs", 0, self.offset, self.offset.to_bytes(4, "big"), line,
                         T0 + dt.timedelta(seconds=self.offset), batch_id))
            self.offset += 1
        table = pa.Table.from_pylist([dict(zip(RAW_ARROW.names, r)) for r in rows] * copies, schema=RAW_ARROW)
        name = os.path.join(self.path, f"batch-{self.n:03d}.parquet")
        pq.write_table(table, name)
        os.utime(name, (1_700_000_000 + self.n, 1_700_000_000 + self.n))
        self.n += 1


def _keys(spec):
    out = []
    for tz, status, n in spec:
        out += [_line(tz, status)] * n
    return out


F3 = [
    _keys([("+0530", 503, 9), ("-0400", 503, 7), ("-0500", 503, 6), ("-0600", 503, 5), ("-0700", 503, 4),
           ("-0800", 503, 3), ("-1000", 503, 1), ("-0400", 200, 2)]),
    _keys([("-1000", 503, 1)]),
    _keys([("-0400", 200, 1)]),
    ["this line is not an access-log line"],
    _keys([("-0500", 503, 2), ("-0800", 503, 1)]),
]


def _run_analysis(spark, folder, run, negative_zones_only=False):
    stream = table_stream(spark, folder, schemas.RAW_LOG_RECORDS, None, 1)
    handler = LogAnalysis(spark, f"{run}/state", result_topic(spark, f"{run}/results"), negative_zones_only=negative_zones_only)
    run_until_caught_up(stream, f"{run}/checkpoint", handler)
    msgs = current_messages(handler.results).collect()
    return {(m.batch_id, m.message_type): m.value for m in msgs}


@pytest.fixture()
def f3_folder():
    folder = RawFolder()
    for i, lines in enumerate(F3):
        folder.add(i, lines, copies=2 if i == 0 else 1)
    return folder


def test_five_batches_default(spark, f3_folder):
    run = tempfile.mkdtemp(prefix="analysis-")
    got = _run_analysis(spark, f3_folder.path, run)
    assert got == {
        (0, "TimeZoneResponseCodeCounts"): "[(+0530+503,9), (-0400+200,2), (-0400+503,7), (-0500+503,6), "
                                           "(-0600+503,5), (-0700+503,4), (-0800+503,3), (-1000+503,1)]",
        (0, "TopTimeZone503"): "[(+0530+503,9), (-0400+503,7), (-0500+503,6), (-0600+503,5), (-0700+503,4)]",
        (1, "TimeZoneResponseCodeCounts"): "[(-1000+503,2)]",
        (1, "TopTimeZone503"): "[(-1000+503,2)]",
        (2, "TimeZoneResponseCodeCounts"): "[(-0400+200,3)]",
        (4, "TimeZoneResponseCodeCounts"): "[(-0500+503,8), (-0800+503,4)]",
        (4, "TopTimeZone503"): "[(-0500+503,8), (-0800+503,4)]",
    }


def test_five_batches_negative_zones_only(spark, f3_folder):
    run = tempfile.mkdtemp(prefix="analysis-")
    got = _run_analysis(spark, f3_folder.path, run, negative_zones_only=True)
    assert got[(0, "TopTimeZone503")] == "[(-0400+503,7), (-0500+503,6), (-0600+503,5), (-0700+503,4), (-0800+503,3)]"
    assert got[(1, "TopTimeZone503")] == "[(-1000+503,2)]"


def test_restart_runs_only_the_new_batch(spark, f3_folder):
    run = tempfile.mkdtemp(prefix="analysis-")
    first = _run_analysis(spark, f3_folder.path, run)
    f3_folder.add(5, _keys([("-1000", 503, 20)]))
    second = _run_analysis(spark, f3_folder.path, run)
    new = {k: v for k, v in second.items() if k not in first}
    assert new == {(5, "TimeZoneResponseCodeCounts"): "[(-1000+503,22)]", (5, "TopTimeZone503"): "[(-1000+503,22)]"}
    assert all(second[k] == v for k, v in first.items())


def test_landing_adds_no_record_twice(spark, f3_folder):
    run = tempfile.mkdtemp(prefix="landing-")
    stream = table_stream(spark, f3_folder.path, schemas.RAW_LOG_RECORDS, None, 1)
    land_raw_topic(spark, stream, f"{run}/table", f"{run}/checkpoint")
    # The same records landed again under another checkpoint, as a replay would.
    land_raw_topic(spark, table_stream(spark, f3_folder.path, schemas.RAW_LOG_RECORDS, None, 2),
                   f"{run}/table", f"{run}/checkpoint-replay")
    landed = spark.read.parquet(f"{run}/table")
    assert landed.count() == landed.select("topic", "partition", "offset").distinct().count() == f3_folder.offset


def _split_result_files(spark, sf_dir, parts):
    folder = tempfile.mkdtemp(prefix="results-")
    rows = result_records(spark, sf_dir).toArrow()
    n = rows.num_rows
    for i in range(parts):
        name = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(rows.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), name)
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_live_board_resumes_without_double_counting(spark, sf_dir):
    raw = spark.read.parquet(os.path.join(sf_dir, "raw_log_records.parquet")).toArrow()
    folder = tempfile.mkdtemp(prefix="board-")
    n = raw.num_rows
    run = tempfile.mkdtemp(prefix="board-run-")

    def run_board():
        stream = table_stream(spark, folder, schemas.RAW_LOG_RECORDS, "*.parquet", 1)
        writer = BoardWriter(spark, f"{run}/state", f"{run}/board")
        run_until_caught_up(stream, f"{run}/checkpoint", writer)
        return writer.board.read(writer.board.last())

    for i, (a, b) in enumerate([(0, n // 2), (n // 2, n)]):
        name = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(raw.slice(a, b - a), name)
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))
        board = run_board()
    want = counts.top_503_overall(spark, sf_dir)
    assert normalize(board.select("rank", "tz", "total").toArrow()) == normalize(want.toArrow())


def test_folder_watch_publishes_each_file_once(spark, sf_dir):
    lines = spark.read.parquet(os.path.join(sf_dir, "log_file_lines.parquet")).toArrow()
    names = sorted(set(lines.column("file_name").to_pylist()))
    folder = tempfile.mkdtemp(prefix="incoming-")
    run = tempfile.mkdtemp(prefix="ingest-")
    topic = TopicTable(spark, f"{run}/topic", "raw_access_logs")
    for i, name in enumerate(names):
        mask = pa.compute.equal(lines.column("file_name"), name)
        path = os.path.join(folder, f"file-{i:03d}.parquet")
        pq.write_table(lines.filter(mask), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        if i == len(names) // 2:
            watch_folder(spark, folder, topic, f"{run}/checkpoint", max_files_per_trigger=2)
    watch_folder(spark, folder, topic, f"{run}/checkpoint", max_files_per_trigger=2)
    got = published_lines(topic)
    want = files.file_to_topic_ingest(spark, sf_dir)
    assert normalize(got.toArrow()) == normalize(want.toArrow())


def test_minute_windows_stream_writes_only_final_windows(spark, sf_dir):
    from logpulse.plans.timeline import minute_503_counts
    from logpulse.streaming.windows import write_minute_windows

    run = tempfile.mkdtemp(prefix="windows-")
    write_minute_windows(spark, sf_dir, f"{run}/out", f"{run}/checkpoint")
    got = {tuple(r) for r in spark.read.parquet(f"{run}/out").select(
        "tz", "window_start", "window_end", "requests", "n_503").collect()}
    want = {tuple(r) for r in minute_503_counts(spark, sf_dir).collect()}
    assert got and got <= want
    # Every window ending well before the last log time is final and written.
    last = max(w[1] for w in want)
    settled = {w for w in want if w[2] <= last - dt.timedelta(hours=3)}
    assert settled <= got


def test_minute_windows_over_several_files_with_a_line_dated_far_ahead(spark, sf_dir, tmp_path):
    from logpulse.plans.timeline import minute_503_counts
    from logpulse.streaming.windows import current_windows, write_minute_windows

    records = pq.read_table(f"{sf_dir}/raw_log_records.parquet").sort_by("timestamp")
    # A made-up record in a partition that the table has.
    ahead = records.slice(0, 1).to_pylist()[0] | {
        "topic": "raw_access_logs", "offset": 10**6, "value": '10.0.0.1 - - [01/Jan/2099:00:00:00 +0000] "GET /a HTTP/1.1" 503 5'}
    folder, size = tmp_path / "raw_log_records.parquet", -(-len(records) // 4)
    folder.mkdir()
    parts = [records.slice(i * size, size) for i in range(4)]
    parts[0] = pa.concat_tables([parts[0], pa.Table.from_pylist([ahead], schema=records.schema)])
    for run in (parts[:3], parts[3:]):
        for part in run:
            pq.write_table(part, folder / f"{len(list(folder.iterdir()))}.parquet")
        write_minute_windows(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "checkpoint"), max_files_per_trigger=1)
        got = current_windows(spark, str(tmp_path / "out"))
        assert normalize(got.toArrow()) == normalize(minute_503_counts(spark, str(tmp_path)).toArrow())
    assert spark.read.parquet(str(tmp_path / "out" / "epoch=1")).count()


def test_published_messages_fold_into_the_expected_board(spark, f3_folder):
    run = tempfile.mkdtemp(prefix="analysis-")
    msgs = _run_analysis(spark, f3_folder.path, run)
    rows = []
    for (batch, kind), value in sorted(msgs.items()):
        part = 0 if kind == "TimeZoneResponseCodeCounts" else 1
        rows.append(("access_log_results", part, batch, kind, value, T0 + dt.timedelta(minutes=batch)))
    topic = spark.createDataFrame(rows, schemas.RESULT_RECORDS)
    handler = ViewUpdater(spark, tempfile.mkdtemp(prefix="views-"))
    handler(topic, 0)
    views = handler.views()
    board = [(r.tz, r.total) for r in views.where("view = 'top_503'").orderBy("position").collect()]
    assert board == [("-0500", 8), ("-0800", 4), ("-1000", 2), ("+0530", 9), ("-0400", 7), ("-0600", 5),
                     ("-0700", 4)]
    counts_view = {(r.tz, r.status): r.total for r in views.where("view = 'counts'").collect()}
    assert counts_view[("-0400", 200)] == 3 and counts_view[("-0500", 503)] == 8


def test_micro_batches_as_batches(spark):
    folder = RawFolder()
    for i, lines in enumerate(F3):
        folder.add(100 + i, lines)
    run = tempfile.mkdtemp(prefix="analysis-")
    stream = table_stream(spark, folder.path, schemas.RAW_LOG_RECORDS, None, 1).drop("batch_id")
    handler = LogAnalysis(spark, f"{run}/state", result_topic(spark, f"{run}/results"), batch_col=None)
    run_until_caught_up(stream, f"{run}/checkpoint", handler)
    msgs = current_messages(handler.results).orderBy("batch_id", "message_type").collect()
    tops = [m.value for m in msgs if m.message_type == "TopTimeZone503"]
    assert tops == ["[(+0530+503,9), (-0400+503,7), (-0500+503,6), (-0600+503,5), (-0700+503,4)]",
                    "[(-1000+503,2)]", "[(-0500+503,8), (-0800+503,4)]"]
    assert [m.value for m in msgs if m.message_type == "TimeZoneResponseCodeCounts"][1:] == [
        "[(-1000+503,2)]", "[(-0400+200,3)]", "[(-0500+503,8), (-0800+503,4)]"]


def test_any_arrival_order_gives_the_batch_messages(spark, sf_dir):
    # The landed records dealt over files regardless of batch and time, with a fifth of them landed again.
    raw = spark.read.parquet(os.path.join(sf_dir, "raw_log_records.parquet")).toArrow()
    folder, run = tempfile.mkdtemp(prefix="mixed-"), tempfile.mkdtemp(prefix="mixed-run-")
    order = [i * 7919 % raw.num_rows for i in range(raw.num_rows)]
    for i in range(3):
        name = os.path.join(folder, f"part-{i}.parquet")
        again = order[: len(order) // 5] if i == 2 else []
        pq.write_table(raw.take(order[i::3] + again), name)
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))
    got = _run_analysis(spark, folder, run)
    want = counts.counts_publish(spark, sf_dir).union(counts.top_503_publish(spark, sf_dir)).collect()
    assert got == {(m.batch_id, m.message_type): m.value for m in want}


def test_interval_run_goes_on_until_stopped(spark, f3_folder):
    run = tempfile.mkdtemp(prefix="interval-")
    stream = table_stream(spark, f3_folder.path, schemas.RAW_LOG_RECORDS, None, 100)
    handler = LogAnalysis(spark, f"{run}/state", result_topic(spark, f"{run}/results"))
    q = start_stream(stream, f"{run}/checkpoint", handler, "1 second")
    try:
        q.processAllAvailable()
        f3_folder.add(5, _keys([("-1000", 503, 20)]))
        q.processAllAvailable()
        assert q.isActive
    finally:
        q.stop()
    last = current_messages(handler.results).where("batch_id = 5").collect()
    assert {m.value for m in last} == {"[(-1000+503,22)]"}
