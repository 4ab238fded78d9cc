"""Host sessions on records with copies, missing lines and hosts in mixed case. All log lines are made up for the tests."""

import datetime as dt

import pytest

from logpulse.plans.timeline import host_sessions

RECORD = "topic string, partition int, offset long, key binary, value string, timestamp timestamp, batch_id long"
START = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)


def _line(host, seconds, path, size=10):
    at = (START + dt.timedelta(seconds=seconds)).strftime("%d/%b/%Y:%H:%M:%S")
    return f'{host} - - [{at} +0000] "GET {path} HTTP/1.1" 200 {size}'


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    lines = [_line("Web", 0, "/a?x=1"), _line("web", 30, "/a"), _line("web", 30 + 1800, "/b"), _line("web", 30 + 3601, "/a"),
             _line("bot", 59, "/a", 2**63 - 1), _line("bot", 61, "/a", 1), None, "", "no log line",
             '- - - [31/Feb/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 1']
    rows = [("raw_access_logs", 0, offset, None, line, START, 0) for offset, line in enumerate(lines)]
    folder = str(tmp_path_factory.mktemp("sessions"))
    # The first two records were landed twice; one line was sent again at an offset of its own.
    rows += rows[:2] + [("raw_access_logs", 0, 99, None, lines[3], START, 0)]
    spark.createDataFrame(rows, RECORD).write.parquet(f"{folder}/raw_log_records.parquet")
    return folder


def test_sessions_of_odd_records(spark, records):
    start, end = (f"unix_seconds({column}) - {int(START.timestamp())}" for column in ("session_start", "session_end"))
    rows = host_sessions(spark, records).selectExpr("host", start, end, "requests", "bytes", "resources").collect()
    found = {(host, first): tuple(rest) for host, first, *rest in rows}
    assert found == {("web", 0): (1830, 3, 30, 2), ("web", 3631): (3631, 2, 20, 1), ("bot", 59): (61, 2, None, 1)}


def test_records_are_read_and_parsed_once(spark, records):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows which shuffles are used again
    try:
        plan = host_sessions(spark, records)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan parquet") == plan.count("regexp_replace(") == 1
