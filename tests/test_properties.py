"""Properties that hold between jobs, plan shapes, and parsing against a plain-Python parser."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logpulse.operators.messages import route, unpack
from logpulse.operators.requests import with_parsed
from logpulse.plans import counts, files, quality, requests, timeline, traffic

WS = " \t\n\x0b\x0c\r"
NWS = f"[^{re.escape(WS)}]"
PY_LINE = re.compile(
    rf"({NWS}+) ({NWS}+) ({NWS}+) \[([A-Za-z0-9_:/]+)([{re.escape(WS)}])([+\-][0-9]{{4}})\] "
    rf'"({NWS}+) ({NWS}+) ({NWS}+)" ([0-9]{{3}}) ([0-9]+)', re.S)


def py_parse(line):
    m = PY_LINE.match(line) if line is not None else None
    if not m or int(m.group(11)) > 2**63 - 1:
        return None
    g = m.groups()
    return (g[0], g[1], g[2], g[3] + g[4] + g[5], g[5], g[6], g[7], g[8], int(g[9]), int(g[10]))


TOKENS = ["h", "-", "u1", "[", "]", '"', " ", "\t", "\x0b", "01/Jan/2024:00:00:00", "-0400", "+0530",
          "GET", "/a?b", "HTTP/1.0", "200", "503", "007", "12", "99999999999999999999", "é", "x y",
          '"-"', '"agent"']


def _line_from(parts):
    return "".join(parts)


VALID_LIKE = st.builds(
    lambda host, sp, tz, ws, status, size, tail: (
        f'{host} - u [01/Jan/2024:00:00:00{ws}{tz}]{sp}"GET /p HTTP/1.1" {status} {size}{tail}'),
    st.sampled_from(["h", "H.example", "é", "h\x0bx"]), st.sampled_from([" ", "  "]),
    st.sampled_from(["-0400", "+0530", "-0000", "+9999"]), st.sampled_from([" ", "\t", "\x0b", "x"]),
    st.sampled_from(["200", "503", "007", "5030", "20"]),
    st.sampled_from(["0", "12", "9223372036854775807", "9223372036854775808", "-", "12abc"]),
    st.sampled_from(["", ' "-" "a"', "\n tail"]))
RANDOM_LINE = st.lists(st.sampled_from(TOKENS), max_size=14).map(_line_from)


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(VALID_LIKE, RANDOM_LINE), min_size=1, max_size=40))
def test_parse_matches_plain_python(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, value string")
    got = {r.i: r for r in with_parsed(df).collect()}
    for i, line in enumerate(lines):
        r = got[i]
        mine = (r.host, r.ident, r.auth_user, r.time_text, r.tz, r.method, r.path, r.protocol, r.status,
                r.bytes) if r.is_valid else None
        assert mine == py_parse(line), repr(line)


def test_final_running_totals_equal_whole_input_counts(spark, sf_dir):
    last = counts.running_counts(spark, sf_dir).groupBy("tz", "status").agg(F.max("total").alias("n"))
    totals = counts.zone_status_totals(spark, sf_dir)
    assert sorted(last.collect()) == sorted(totals.select("tz", "status", "n").collect())
    n_valid = requests.valid_requests(spark, sf_dir).count()
    assert totals.agg(F.sum("n")).first()[0] == n_valid


def test_unpacking_published_messages_gives_back_the_totals(spark, sf_dir):
    msgs = counts.counts_publish(spark, sf_dir)
    as_results = msgs.select(F.lit("access_log_results").alias("topic"), F.lit(0).alias("partition"),
                             F.col("batch_id").alias("offset"), F.col("message_type").alias("key"), "value",
                             F.timestamp_seconds(F.col("batch_id")).alias("timestamp"))
    back = unpack(route(as_results)).select(F.col("offset").alias("batch_id"), "tz", "status", "total")
    assert sorted(back.collect()) == sorted(counts.running_counts(spark, sf_dir).collect())


def test_reject_reasons_cover_every_invalid_record(spark, sf_dir):
    invalid = requests.parse_access_log(spark, sf_dir).where(~F.col("is_valid")).count()
    by_reason = quality.reject_reason_counts(spark, sf_dir).agg(F.sum("n")).first()[0] or 0
    assert invalid == by_reason


def test_sessions_partition_each_hosts_requests(spark, sf_dir):
    sessions = timeline.host_sessions(spark, sf_dir).agg(F.sum("requests")).first()[0]
    hosts = traffic.host_first_last_seen(spark, sf_dir).agg(F.sum("requests")).first()[0]
    assert sessions == hosts


def test_line_numbers_are_dense_per_file(spark, sf_dir):
    n = files.log_line_numbers(spark, sf_dir).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("c"), F.max("line_no").alias("m"), F.min("line_no").alias("lo"))
    assert n.where((F.col("c") != F.col("m")) | (F.col("lo") != 1)).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
