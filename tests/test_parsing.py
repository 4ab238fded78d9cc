"""Line parsing, log times, keys and reject reasons on small made-up lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logpulse.functions.parsing import parse_line, referrer_agent, referrer_site, resource, section
from logpulse.functions.timeparse import log_time
from logpulse.plans.quality import reject_reason
from logpulse.sources.topics import key_to_seq, seq_to_key, seq_to_key_hex

H = "h - - [01/Jan/2024:00:00:00 -0400] "

# Each case: line, then (tz, status, bytes) or None when the line is invalid.
PARSE_CASES = [
    (H + '"GET /a HTTP/1.0" 200 10', ("-0400", 200, 10)),
    ('192.0.2.1 id u1 [01/Jan/2024:00:00:00 +0530] "POST /a?b=1 HTTP/1.1" 503 0', ("+0530", 503, 0)),
    ('h - - [01/Jan/2024:00:00:00 +0000] "GET /a HTTP/1.0" 200 10 "-" "agent"', ("+0000", 200, 10)),
    (H + '"GET /a HTTP/1.0" 200 12abc', ("-0400", 200, 12)),
    ('h - - [no_date -9999] "GET /a HTTP/1.0" 200 10', ("-9999", 200, 10)),
    ('h - - [01/Jan/2024:00:00:00\t-0400] "GET /a HTTP/1.0" 200 10', ("-0400", 200, 10)),
    ('h - - [01/Jan/2024:00:00:00\x0b-0400] "GET /a HTTP/1.0" 200 10', ("-0400", 200, 10)),
    ('h - - [01/Jan/2024:00:00:00 -0000] "GET /a HTTP/1.0" 007 010', ("-0000", 7, 10)),
    (H + '"GET /a HTTP/1.0" 200 9223372036854775807', ("-0400", 200, 9223372036854775807)),
    (H + '"get /ñ http/1.1" 200 1', ("-0400", 200, 1)),
    (H + '"GET /a HTTP/1.0" 404 -', None),
    (H + '"GET /a" 200 10', None),
    (H + '"GET /a b HTTP/1.0" 200 10', None),
    (H + '"GET /a HTTP/1.0" 5030 10', None),
    ('h - - [2024-01-01T00:00:00 -0400] "GET /a HTTP/1.0" 200 10', None),
    ('h - - [01/Jan/2024:00:00:00] "GET /a HTTP/1.0" 200 10', None),
    (" " + H + '"GET /a HTTP/1.0" 200 10', None),
    ("", None),
    (H + '"GET /a HTTP/1.0" 200 9223372036854775808', None),
    (None, None),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(PARSE_CASES)], "i int, line string")
    got = {r.i: r for r in df.select("i", parse_line(F.col("line")).alias("r")).select("i", "r.*").collect()}
    for i, (line, want) in enumerate(PARSE_CASES):
        r = got[i]
        assert (((r.tz, r.status, r.bytes) if r.is_valid else None) == want), line
        if want is None:
            assert r.host is None and r.time_text is None


def test_parsed_fields_keep_case_and_whitespace_in_time(spark):
    line = 'Host.Example ident User [01/Jan/2024:00:00:00\t-0400] "get /A?x=1 Http/1.1" 200 5'
    r = spark.createDataFrame([(line,)], "line string").select(parse_line(F.col("line")).alias("r")).first().r
    assert (r.host, r.ident, r.auth_user, r.method, r.path, r.protocol) == (
        "Host.Example", "ident", "User", "get", "/A?x=1", "Http/1.1")
    assert r.time_text == "01/Jan/2024:00:00:00\t-0400"


@pytest.mark.parametrize("text,tz,want", [
    ("01/Mar/2026:20:58:44 -0330", "-0330", dt.datetime(2026, 3, 2, 0, 28, 44)),
    ("02/Mar/2026:06:39:04 +0530", "+0530", dt.datetime(2026, 3, 2, 1, 9, 4)),
    ("31/Feb/2026:00:00:00 +0000", "+0000", None),
    ("15/mar/2026:10:00:00 +0000", "+0000", None),
    ("01/Mar/2026:24:00:00 +0000", "+0000", None),
    ("01/Mar/2026:23:59:60 +0000", "+0000", None),
    ("01/Mar/2026:10:00:00 +0060", "+0060", None),
    ("29/Feb/2024:23:59:59 -0000", "-0000", dt.datetime(2024, 2, 29, 23, 59, 59)),
])
def test_log_time(spark, text, tz, want):
    df = spark.createDataFrame([(text, tz)], "t string, z string")
    got = df.select(log_time(F.col("t"), F.col("z")).alias("x")).first().x
    assert got == want


def test_keys_round_trip(spark):
    df = spark.createDataFrame([(1,), (258,), (2147483647,)], "seq long")
    rows = df.select(seq_to_key_hex(F.col("seq")).alias("h"),
                     key_to_seq(seq_to_key(F.col("seq"))).alias("back")).collect()
    assert [r.h for r in rows] == ["00000001", "00000102", "7FFFFFFF"]
    assert [r.back for r in rows] == [1, 258, 2147483647]


def test_key_decoding_rejects_other_lengths(spark):
    df = spark.createDataFrame([(bytes([0, 0, 1, 2]),), (bytes([255, 255, 255, 254]),), (bytes(8),), (None,)],
                               "k binary")
    assert [r.s for r in df.select(key_to_seq(F.col("k")).alias("s")).collect()] == [258, -2, None, None]


def test_combined_fields_and_resource(spark):
    line = H + '"GET /shop/a.gif?x=1 HTTP/1.0" 200 5 "https://Www.Example.com:8080/p?q" "Bot/1 (crawl)" extra'
    df = spark.createDataFrame([(line,)], "line string")
    r = df.select(referrer_agent(F.col("line")).alias("ra")).first().ra
    assert (r.referrer, r.agent) == ("https://Www.Example.com:8080/p?q", "Bot/1 (crawl)")
    site = df.select(referrer_site(F.lit("https://Www.Example.com:8080/p?q")).alias("s")).first().s
    assert site == "www.example.com"
    one = spark.createDataFrame([("/shop/a.gif?x=1",), ("/",), ("abc",), ("a/b/c",)], "p string")
    got = [(r.r, r.s) for r in one.select(resource(F.col("p")).alias("r"),
                                           section(resource(F.col("p"))).alias("s")).collect()]
    assert got == [("/shop/a.gif", "/shop"), ("/", "/"), ("abc", "abc"), ("a/b/c", "a/b")]


def test_plain_line_has_no_referrer(spark):
    df = spark.createDataFrame([(H + '"GET / HTTP/1.0" 200 5',)], "line string")
    r = df.select(referrer_agent(F.col("line")).alias("ra")).first().ra
    assert r.referrer is None and r.agent is None


@pytest.mark.parametrize("line,reason", [
    (None, "null_value"),
    ("", "blank"),
    (" \t\r", "blank"),
    ('{"json": true}', "prefix"),
    (" " + H + '"GET /a HTTP/1.0" 200 10', "prefix"),
    ('h - - [2024-01-01T00:00:00 -0400] "GET /a HTTP/1.0" 200 10', "time"),
    (H + '"GET /a" 200 10', "request"),
    (H + '"GET /a HTTP/1.0" 5030 10', "status"),
    (H + '"GET /a HTTP/1.0" 404 -', "bytes"),
    (H + '"GET /a HTTP/1.0" 200 99999999999999999999', "bytes_overflow"),
])
def test_reject_reasons(spark, line, reason):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(reject_reason(F.col("line")).alias("r")).first().r == reason
