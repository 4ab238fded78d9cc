"""Links that broke and were mended, silences in any order of arrival, restarts without a checkpoint, and erasure of whole host names; all lines are made up."""

import datetime as dt

import pytest

from logpulse.plans import counts
from logpulse.plans.quality import client_erasure, uncounted_responses
from logpulse.plans.traffic import broken_links
from logpulse.streaming.analysis import continue_from_records, current_messages
from logpulse.streaming.silences import SilenceWatch

SCHEMA = "topic string, partition int, offset long, key binary, value string, timestamp timestamp, batch_id long"
T0 = dt.datetime(2026, 3, 2)


def _line(tz="-0400", status="200", host="h1", request="GET / HTTP/1.0", size="5"):
    return f'{host} - - [01/Mar/2026:10:00:00 {tz}] "{request}" {status} {size}'


def _records(spark, rows):
    return spark.createDataFrame([("Raw_Access_Logs", 0, i, b"", line, T0 + dt.timedelta(minutes=m), m) for i, (m, line) in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("batches", [[range(9)], [[0, 1, 2, 3], [4, 5], [6, 7, 8]], [[8], [3, 0], [6, 5], [1, 7], [2, 4]]])
def test_silences_do_not_depend_on_the_order_of_arrival(spark, tmp_path, batches):
    rows = [(0, _line()), (60, _line()), (121, _line()), (5, _line("+0000")), (130, "no log line"), (150, _line()), (300, _line()), (301, _line()), (365, "")]
    watch = SilenceWatch(spark, str(tmp_path))
    for epoch, picked in enumerate(batches):
        for _ in range(2 if epoch == 1 else 1):
            watch(_records(spark, rows).where(f"offset in ({', '.join(map(str, picked))})"), epoch)
        if epoch == 1 and len(batches) == 3:
            # Reported while still quiet.
            assert [(r.tz, r.back_at) for r in watch.table.read(1).where("back_at is null").collect()] == [("+0000", None)]
    got = {(r.tz, r.quiet_since, r.back_at, r.quiet_seconds) for r in watch.table.read(watch.table.last()).collect()}
    at = lambda m: T0 + dt.timedelta(minutes=m)
    assert got == {("-0400", at(60), at(121), 3660.0), ("-0400", at(150), at(300), 9000.0), ("-0400", at(301), None, 3840.0), ("+0000", at(5), None, 21600.0)}


def test_a_lost_checkpoint_changes_no_later_message(spark, sf_dir, tmp_path):
    want = {(r.batch_id, r.message_type): r.value for r in counts.counts_publish(spark, sf_dir).union(counts.top_503_publish(spark, sf_dir)).collect()}
    for restart in (0, 15_000):
        for _ in range(2):
            results = continue_from_records(spark, sf_dir, str(tmp_path / str(restart)), restart)
        assert {(r.batch_id, r.message_type): r.value for r in current_messages(results).collect()} == {k: v for k, v in want.items() if k[0] >= restart}


def test_erasure_blanks_whole_names_only(spark, tmp_path):
    named = ["a.b GET", "x A.B", '"http://a.b/"', "a.b"]
    other = ["xa.b", "a.b.c", "a.b-c", "axb", "a.b:80", None, ""]
    _records(spark, list(enumerate(named + other))).write.parquet(f"{tmp_path}/raw_log_records.parquet")
    rows = sorted(client_erasure(spark, str(tmp_path), ("a.b", "q")).collect(), key=lambda r: r.offset)
    assert [(r.value, r.erased) for r in rows] == [(None, True)] * len(named) + [(line, False) for line in other]
    assert not any(r.erased for r in client_erasure(spark, str(tmp_path), ()).collect())


def test_missed_answers_have_free_requests_and_sizes(spark, tmp_path):
    lines = [_line(), _line(size="-"), _line(request=""), _line(request='GET /a "b c" HTTP/1.0'), _line(size="9" * 30), _line(status="20"), _line(tz="0400"), None, _line(status="503", size="-")]
    _records(spark, list(enumerate(lines))).write.parquet(f"{tmp_path}/raw_log_records.parquet")
    assert {tuple(r) for r in uncounted_responses(spark, str(tmp_path)).collect()} == {("-0400", 200, 1, 4, 0.8), ("-0400", 503, 0, 1, 1.0)}


def test_only_links_that_stay_broken_are_listed(spark, tmp_path):
    site, lines = "https://www.example.com", []

    def ask(minute, path, status, referrer, host="h1"):
        lines.append(f'{host} - - [01/Mar/2026:10:{minute:02}:00 +0000] "GET {path} HTTP/1.0" {status} 5 "{referrer}" "agent"')

    ask(1, "/gone?a=1", 404, f"{site}/map?x=1")
    ask(3, "/gone", 404, f"{site}/map", "H1")
    ask(2, "/gone", 404, site, "h2")
    ask(2, "/gone", 200, "-")
    ask(4, "/mended", 404, f"{site}/map")
    ask(5, "/mended", 304, "-")
    ask(4, "/tie", 404, f"{site}/map")
    ask(4, "/tie", 200, f"{site}/map")
    ask(6, "/never", 404, "https://other.example.org/")
    ask(61, "/undated", 404, f"{site}/map")
    ask(7, "/failed", 404, f"{site}/map")
    ask(8, "/failed", 500, f"{site}/map")
    _records(spark, list(enumerate(lines))).write.parquet(f"{tmp_path}/raw_log_records.parquet")
    at = lambda minute: dt.datetime(2026, 3, 1, 10, minute)
    assert {tuple(r) for r in broken_links(spark, str(tmp_path)).collect()} == {
        ("/map", "/gone", 2, 1, at(3)), ("/", "/gone", 1, 1, at(2)), ("/map", "/failed", 1, 1, at(7))}
