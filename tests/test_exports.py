"""Exported logs: days larger than a task, nothing personal in the shareable log, and searches forward in time."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from logpulse.operators.sequences import in_total_order, number_placed
from logpulse.plans.exports import shareable_request_log, write_chronological_logs
from logpulse.plans.trends import client_recovery_after_503

SCHEMA = "topic string, partition int, offset long, key binary, value string, timestamp timestamp, batch_id long"
ARRIVED = dt.datetime(2026, 3, 2, 12)


def _table(spark, folder, lines):
    rows = [("raw_access_logs", 0, i, i.to_bytes(4, "big"), line, ARRIVED, 0) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/raw_log_records.parquet")
    return str(folder)


def test_numbers_have_no_gaps_in_a_group_that_many_tasks_share(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 50 == 0, F.lit(None)).when(F.col("id") % 7 == 0, "b").otherwise("a").alias("g"),
                                    (F.col("id") * 7919 % 5000).alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = in_total_order(rows, ["g", "v"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert placed.where("g = 'a'").select(F.spark_partition_id()).distinct().count() > 1
    got = number_placed(placed, ["g"], "no").collect()
    for group in (None, "a", "b"):
        mine = sorted((r.no, r.v) for r in got if r.g == group)
        assert [no for no, _ in mine] == list(range(1, len(mine) + 1)) and [v for _, v in mine] == sorted(v for _, v in mine)
    assert sorted(r.no for r in number_placed(placed, [], "no").collect()) == list(range(1, 5001))
    assert number_placed(in_total_order(rows.where("false"), ["g", "v"]), ["g"]).count() == 0


def test_text_logs_hold_each_day_in_order(spark, sf_dir, tmp_path):
    want = write_chronological_logs(spark, sf_dir, str(tmp_path / "logs")).collect()
    days = {r.day for r in want}
    assert len(days) > 10
    for day in days:
        lines = []
        for part in sorted(glob.glob(os.path.join(str(tmp_path / "logs"), f"day={day}", "part-*"))):
            with open(part, newline="\n") as text:
                lines += text.read().split("\n")[:-1]
        assert lines == [r.line for r in sorted((r for r in want if r.day == day), key=lambda r: r.line_no)]


def test_shareable_log_names_no_host_user_or_rare_resource(spark, tmp_path):
    # Made-up hosts and user names.
    lines = [f'Host-{i}.example secret-{i} user-{i} [01/Mar/2026:10:0{i}:00 +0000] "GET {path} HTTP/1.0" 200 5'
             for i in range(6) for path in ("/shop?id=user-1", f"/home/user-{i}", "/team" if i < 4 else "/shop")]
    rows = shareable_request_log(spark, _table(spark, tmp_path, lines), secret="made-up").collect()
    assert len(rows) == len(lines) and len({r.host_id for r in rows}) == 6
    text = " ".join(str(r) for r in rows).lower()
    assert not any(word in text for word in ("host-", "user-", "secret-", "/home", "/team"))
    assert {r.resource for r in rows} == {"/shop", None}


def test_recovery_looks_past_failures_equal_times_and_chunks(spark, tmp_path):
    def line(host, day, time, tz, status):
        return f'{host} - - [0{day}/Mar/2026:{time} {tz}] "GET / HTTP/1.0" {status} 5'

    lines = [line("a", 1, "10:00:00", "+0000", 503), line("A", 1, "10:00:00", "+0000", 200), line("a", 1, "10:00:01", "-0100", 503),
             line("a", 1, "12:00:05", "+0000", 404), line("a", 2, "14:00:00", "+0000", 304), line("b", 1, "10:00:00", "+0000", 503),
             line("a", 3, "00:00:00", "+0000", 503)]
    got = {(r.tz, str(r.day)): tuple(r)[2:] for r in client_recovery_after_503(spark, _table(spark, tmp_path, lines)).collect()}
    day = 86400 + 4 * 3600
    assert got == {("+0000", "2026-03-01"): (2, 1, day, day), ("-0100", "2026-03-01"): (1, 1, day - 3601, day - 3601),
                   ("+0000", "2026-03-03"): (1, 0, None, None)}
