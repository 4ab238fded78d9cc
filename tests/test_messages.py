"""Routing, unpacking and folding of result messages on small made-up messages."""

import datetime as dt

from pyspark.sql import functions as F

from logpulse.operators.messages import render_list, route, unpack
from logpulse.streaming.views import merge_latest

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
SCHEMA = "topic string, partition int, offset long, key string, value string, timestamp timestamp"


def _results(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_route_drops_unusable_messages(spark):
    df = _results(spark, [
        ("access_log_results", 0, 0, "TimeZoneResponseCodeCounts", "[(-0400+200,2)]", T0),
        ("access_log_results", 0, 1, "TimeZoneResponseCodeCounts", "[]", T0),
        ("access_log_results", 0, 2, "Other", "[(-0400+200,2)]", T0),
        ("access_log_results", 0, 3, None, "[(-0400+200,2)]", T0),
        ("access_log_results", 0, 4, "TopTimeZone503", None, T0),
        ("access_log_results", 1, 0, "TopTimeZone503", "[(+0530+503,9)]", T0),
        ("Access_Log_Results", 1, 1, "TopTimeZone503", "[(+0530+503,9)]", T0),
        ("access_log_results", 1, 2, "topTimeZone503", "[(+0530+503,9)]", T0),
    ])
    got = sorted((r.partition, r.offset, r.view) for r in route(df).collect())
    assert got == [(0, 0, "counts"), (1, 0, "top_503")]


def test_unpack_positions_and_skips(spark):
    df = _results(spark, [
        ("access_log_results", 0, 0, "TimeZoneResponseCodeCounts",
         "[(+0530+503,9), (-0500+404), (-0400+200,x), (-0000+7,2147483648)]", T0),
    ])
    got = [(r.entry_pos, r.tz, r.status, r.total) for r in unpack(route(df)).orderBy("entry_pos").collect()]
    assert got == [(1, "+0530", 503, 9), (4, "-0000", 7, 2147483648)]


def test_render_then_unpack_round_trip(spark):
    entries = spark.createDataFrame([([("-0400+200", 3), ("+0530+503", 12)],)],
                                    "e array<struct<label:string,total:bigint>>")
    text = entries.select(render_list(F.col("e")).alias("v")).first().v
    assert text == "[(-0400+200,3), (+0530+503,12)]"
    df = _results(spark, [("access_log_results", 0, 0, "TimeZoneResponseCodeCounts", text, T0)])
    got = [(r.tz, r.status, r.total) for r in unpack(route(df)).orderBy("entry_pos").collect()]
    assert got == [("-0400", 200, 3), ("+0530", 503, 12)]


def test_totals_are_replaced_not_added_and_replays_change_nothing(spark):
    later = T0 + dt.timedelta(minutes=1)
    df = _results(spark, [
        ("access_log_results", 0, 0, "TimeZoneResponseCodeCounts", "[(-0400+200,2)]", T0),
        ("access_log_results", 0, 1, "TimeZoneResponseCodeCounts", "[(-0400+200,3)]", later),
    ])
    e = unpack(route(df)).drop("message_type")
    empty = e.limit(0)
    once = merge_latest(empty, e, ["tz", "status"], F.struct("timestamp", "partition", "offset", "entry_pos"))
    twice = merge_latest(once, e, ["tz", "status"], F.struct("timestamp", "partition", "offset", "entry_pos"))
    assert [r.total for r in once.collect()] == [3]
    assert [r.total for r in twice.collect()] == [3]
