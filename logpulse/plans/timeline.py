"""Jobs over log time: minute and sliding windows, outages, anomalies and host sessions.

Counts are first reduced to (offset, minute) or (offset, hour) buckets with
a partial aggregate, and only those small bucket tables are expanded into
sliding windows or scanned in time order.  Host sessions use the chunked
sequence operators, so one very busy host never lands on a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.functions.parsing import ascii_lower, resource
from logpulse.functions.timeparse import utc_hour, utc_minute
from logpulse.operators.ranking import top_k
from logpulse.operators.requests import once_per_row, valid_rows
from logpulse.operators.sequences import previous_row, running_sum
from logpulse.plans.sqlparts import TIMED_CTE, lower_ascii, utc_trunc
from logpulse.sources.tables import raw_log_records

MAX_LATENESS_SECONDS = 2 * 3600
SESSION_GAP_SECONDS = 30 * 60
# Seconds of log time per chunk when ordering one host's requests.
TIME_CHUNK_SECONDS = 60
# Microseconds.
HOUR = 3600 * 1_000_000


def _timed(spark: SparkSession, data_dir: str, *cols: str, derived: dict[str, Column] | None = None) -> DataFrame:
    v = valid_rows(raw_log_records(spark, data_dir), *cols, "log_time", derived=derived)
    return v.where(F.col("log_time").isNotNull())


def _on_time(df: DataFrame, max_lateness_seconds: int) -> DataFrame:
    lag = F.unix_micros("timestamp") - F.unix_micros("log_time")
    return df.where(lag <= F.lit(int(max_lateness_seconds) * 1_000_000).cast("bigint"))


def minute_counts(df: DataFrame) -> DataFrame:
    """Requests and 503s per (tz, UTC minute of log time)."""
    return df.groupBy("tz", utc_minute(F.col("log_time")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("status") == 503, 1)).alias("n_503"))


def minute_503_counts(spark: SparkSession, data_dir: str, max_lateness_seconds: int = MAX_LATENESS_SECONDS) -> DataFrame:
    """Requests and 503s per offset and minute of log time, leaving out lines over two hours late.

    This is the batch form; ``logpulse.streaming.windows`` runs the same
    count as an event-time stream.
    """
    v = _on_time(_timed(spark, data_dir, "tz", "status", "timestamp"), max_lateness_seconds)
    m = minute_counts(v)
    return m.select("tz", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
                    "requests", "n_503")


_ON_TIME = f"""{TIMED_CTE},
ontime AS (SELECT * FROM timed_ok WHERE epoch_us("timestamp") - epoch_us(log_time) <= 7200000000)"""

MINUTE_503_COUNTS_SQL = f"""WITH {_ON_TIME},
m AS (SELECT tz, {utc_trunc('minute', 'log_time')} AS window_start, count(*) AS requests,
        count(*) FILTER (WHERE status = 503) AS n_503 FROM ontime GROUP BY 1, 2)
SELECT tz, window_start, window_start + INTERVAL 1 MINUTE AS window_end, requests, n_503 FROM m"""


def sliding_503_rate(spark: SparkSession, data_dir: str, window_minutes: int = 10,
                     max_lateness_seconds: int = MAX_LATENESS_SECONDS) -> DataFrame:
    """503 share per offset in sliding windows of ``window_minutes`` advancing by one minute.

    Each (tz, minute) count row is copied into the windows that contain it,
    so the expansion factor applies to minute buckets, not to requests.
    """
    v = _on_time(_timed(spark, data_dir, "tz", "status", "timestamp"), max_lateness_seconds)
    m = minute_counts(v)
    shifted = m.select("tz", "requests", "n_503", F.explode(F.sequence(F.lit(0), F.lit(window_minutes - 1))).alias("k"),
                       "window_start")
    shifted = shifted.withColumn("ws", F.timestamp_seconds(F.unix_seconds("window_start") - F.col("k") * 60))
    w = shifted.groupBy("tz", F.col("ws").alias("window_start")).agg(
        F.sum("requests").alias("requests"), F.sum("n_503").alias("n_503"))
    return w.select("tz", "window_start",
                    F.timestamp_seconds(F.unix_seconds("window_start") + window_minutes * 60).alias("window_end"),
                    "requests", "n_503", (F.col("n_503") / F.col("requests")).alias("share_503"))


SLIDING_503_RATE_SQL = f"""WITH {_ON_TIME},
m AS (SELECT tz, {utc_trunc('minute', 'log_time')} AS minute, status FROM ontime),
x AS (SELECT tz, minute - INTERVAL (k) MINUTE AS window_start, status FROM m, range(0, 10) t(k))
SELECT tz, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS requests,
  count(*) FILTER (WHERE status = 503) AS n_503, count(*) FILTER (WHERE status = 503) / count(*) AS share_503
FROM x GROUP BY tz, window_start"""


def outage_periods(spark: SparkSession, data_dir: str, bucket_minutes: int = 60, min_requests: int = 5,
                   min_share: float = 0.3) -> DataFrame:
    """Runs of consecutive time buckets in which an offset's requests mostly fail with 503."""
    v = _timed(spark, data_dir, "tz", "status")
    size = bucket_minutes * 60
    b = v.groupBy("tz", F.floor(F.unix_seconds("log_time") / size).alias("bucket")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("status") == 503, 1)).alias("n_503"))
    bad = b.where((F.col("requests") >= min_requests) & (F.col("n_503") >= F.lit(min_share) * F.col("requests")))
    # Consecutive bucket numbers minus their rank are constant along a run.
    w = Window.partitionBy("tz").orderBy("bucket")
    runs = bad.withColumn("run", F.col("bucket") - F.row_number().over(w))
    p = runs.groupBy("tz", "run").agg(F.min("bucket").alias("first"), F.max("bucket").alias("last"),
                                     F.count(F.lit(1)).alias("buckets"), F.sum("requests").alias("requests"),
                                     F.sum("n_503").alias("n_503"))
    return p.select("tz", F.timestamp_seconds(F.col("first") * size).alias("period_start"),
                    F.timestamp_seconds((F.col("last") + 1) * size).alias("period_end"),
                    "buckets", "requests", "n_503")


OUTAGE_PERIODS_SQL = f"""WITH {TIMED_CTE},
b AS (SELECT tz, floor(epoch(log_time) / 3600) AS bucket, count(*) AS requests,
        count(*) FILTER (WHERE status = 503) AS n_503 FROM timed_ok GROUP BY 1, 2),
bad AS (SELECT *, bucket - row_number() OVER (PARTITION BY tz ORDER BY bucket) AS run FROM b
        WHERE requests >= 5 AND n_503 >= 0.3 * requests),
p AS (SELECT tz, run, min(bucket) AS first, max(bucket) AS last, count(*) AS buckets,
        CAST(sum(requests) AS BIGINT) AS requests, CAST(sum(n_503) AS BIGINT) AS n_503 FROM bad GROUP BY tz, run)
SELECT tz, to_timestamp(first * 3600) AS period_start, to_timestamp((last + 1) * 3600) AS period_end,
  buckets, requests, n_503 FROM p"""


def zone_503_anomalies(spark: SparkSession, data_dir: str, min_count: int = 10, k: float = 5.0) -> DataFrame:
    """Hours whose 503 count is far above the offset's median hour (median plus k median deviations).

    Hours of an offset's span without any request count as zero.  They are
    not materialized: each offset contributes one weighted zero row, and the
    exact weighted ``percentile`` gives the median over all hours of the
    span, however long it is.
    """
    v = _timed(spark, data_dir, "tz", "status")
    hourly = v.groupBy("tz", utc_hour(F.col("log_time")).alias("hour")).agg(
        F.count(F.when(F.col("status") == 503, 1)).alias("c"))
    span = hourly.groupBy("tz").agg(F.min("hour").alias("h0"), F.max("hour").alias("h1"),
                                    F.count(F.lit(1)).alias("seen"))
    silent = span.select("tz", F.lit(0).cast("bigint").alias("c"), (
        (F.unix_seconds("h1") - F.unix_seconds("h0")) / 3600 + 1 - F.col("seen")).cast("bigint").alias("w"))
    values = hourly.select("tz", "c", F.lit(1).cast("bigint").alias("w")).unionByName(silent.where(F.col("w") > 0))
    values = values.groupBy("tz", "c").agg(F.sum("w").alias("w"))
    med = values.groupBy("tz").agg(F.percentile("c", 0.5, F.col("w")).alias("m"))
    dev = values.join(med, "tz").groupBy("tz").agg(
        F.first("m").alias("m"), F.percentile(F.abs(F.col("c") - F.col("m")), 0.5, F.col("w")).alias("a"))
    j = hourly.join(dev, "tz")
    flagged = j.where((F.col("c") >= min_count) & (F.col("c") > F.col("m") + k * F.greatest("a", F.lit(1.0))))
    return flagged.select("tz", "hour", F.col("c").cast("bigint").alias("n_503"),
                          F.col("m").cast("double").alias("baseline"), F.col("a").cast("double").alias("spread"))


ZONE_503_ANOMALIES_SQL = f"""WITH {TIMED_CTE},
h AS (SELECT tz, {utc_trunc('hour', 'log_time')} AS hour, count(*) FILTER (WHERE status = 503) AS c
      FROM timed_ok GROUP BY 1, 2),
span AS (SELECT tz, min(hour) AS h0, max(hour) AS h1 FROM h GROUP BY tz),
dense AS (SELECT tz, unnest(generate_series(h0, h1, INTERVAL 1 HOUR)) AS hour FROM span),
f AS (SELECT d.tz, d.hour, coalesce(h.c, 0) AS c FROM dense d LEFT JOIN h ON d.tz = h.tz AND d.hour = h.hour),
m AS (SELECT tz, quantile_cont(c, 0.5) AS m FROM f GROUP BY tz),
a AS (SELECT f.tz, any_value(m.m) AS m, quantile_cont(abs(c - m.m), 0.5) AS a FROM f JOIN m ON f.tz = m.tz GROUP BY f.tz)
SELECT f.tz, f.hour, CAST(c AS BIGINT) AS n_503, CAST(a.m AS DOUBLE) AS baseline, CAST(a.a AS DOUBLE) AS spread
FROM f JOIN a ON f.tz = a.tz WHERE c >= 10 AND c > a.m + 5 * greatest(a.a, 1)"""


# --------------------------------------------------------------------------
# Sessions
# --------------------------------------------------------------------------

SESSION_ORDER = ["log_time", "topic", "partition", "offset"]


def sessionized(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Valid timed requests with ``host`` (lower case), ``resource``, ``bytes``, the previous
    request's resource and ``session_no``, numbering each host's sessions from 1 in time order.
    """
    v = _timed(spark, data_dir, "host_lc", "resource", "bytes",
               derived={"host_lc": ascii_lower(F.col("host")), "resource": resource(F.col("path"))})
    # One chunk column for both passes, so the second keeps the first one's partitioning.
    v = v.withColumnRenamed("host_lc", "host").withColumn(
        "_tchunk", F.floor(F.unix_seconds("log_time") / TIME_CHUNK_SECONDS))
    p = previous_row(v, by=["host"], order=SESSION_ORDER, chunk="_tchunk", carry=["log_time", "resource"])
    gap = F.unix_micros("log_time") - F.unix_micros("prev_log_time")
    p = p.withColumn("new_session", F.when(F.col("prev_log_time").isNull() | (gap > gap_seconds * 1_000_000), 1)
                     .otherwise(0))
    s = running_sum(p, by=["host"], order=SESSION_ORDER, chunk="_tchunk", value="new_session", out="session_no")
    return s.drop("_tchunk")


def host_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each host's requests grouped into sessions split by more than ``gap_seconds`` of silence.

    Requests of the same minute always share a session, so only the first
    and last time of each minute are put in order.  Even the busiest host
    has no more of them than there are minutes.
    """
    v = _timed(spark, data_dir, "host_lc", "resource", "bytes",
               derived={"host_lc": ascii_lower(F.col("host")), "resource": resource(F.col("path"))})
    # As a generated column: the records are then de-duplicated once, before both uses of them below.
    v = once_per_row(v.withColumnRenamed("host_lc", "host"), "part",
                     F.floor(F.unix_seconds("log_time") / max(1, min(60, gap_seconds))))
    parts = v.groupBy("host", "part").agg(F.min("log_time").alias("first"), F.max("log_time").alias("last"))
    in_time = Window.partitionBy("host").orderBy("part")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    parts = parts.withColumn("new", F.coalesce((silence > gap_seconds * 1_000_000).cast("int"), F.lit(1)))
    parts = parts.select("host", "part", F.sum("new").over(in_time).alias("session_no"))
    return v.join(parts, ["host", "part"]).groupBy("host", "session_no").agg(
        F.min("log_time").alias("session_start"), F.max("log_time").alias("session_end"),
        F.count(F.lit(1)).alias("requests"), F.sum(F.col("bytes").cast("decimal(20,0)")).try_cast("bigint").alias("bytes"),
        F.countDistinct("resource").alias("resources")).drop("session_no")


_SESSIONS = f"""{TIMED_CTE},
s0 AS (SELECT {lower_ascii('host')} AS host, log_time, topic, "partition", "offset", bytes,
         split_part(path, '?', 1) AS resource FROM timed_ok),
s1 AS (SELECT *, lag(log_time) OVER w AS prev_time, lag(resource) OVER w AS prev_resource FROM s0
       WINDOW w AS (PARTITION BY host ORDER BY log_time, topic, "partition", "offset")),
s2 AS (SELECT *, CASE WHEN prev_time IS NULL OR epoch_us(log_time) - epoch_us(prev_time) > 1800000000
                      THEN 1 ELSE 0 END AS new_session FROM s1),
s3 AS (SELECT *, sum(new_session) OVER (PARTITION BY host ORDER BY log_time, topic, "partition", "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM s2)"""

HOST_SESSIONS_SQL = f"""WITH {_SESSIONS}
SELECT host, min(log_time) AS session_start, max(log_time) AS session_end, count(*) AS requests,
  CAST(sum(bytes) AS BIGINT) AS bytes, count(DISTINCT resource) AS resources
FROM s3 GROUP BY host, session_no"""


def session_path_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent steps from one resource to the next within host sessions."""
    s = sessionized(spark, data_dir)
    steps = s.where(F.col("new_session") == 0).groupBy(
        F.col("prev_resource").alias("from_resource"), F.col("resource").alias("to_resource")).agg(
        F.count(F.lit(1)).alias("n"))
    ranked = top_k(steps, k, [F.col("n").desc(), F.col("from_resource"), F.col("to_resource")])
    return ranked.select("rank", "from_resource", "to_resource", "n")


SESSION_PATH_PAIRS_SQL = f"""WITH {_SESSIONS},
st AS (SELECT prev_resource AS from_resource, resource AS to_resource, count(*) AS n
       FROM s3 WHERE new_session = 0 GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY n DESC, from_resource, to_resource) AS BIGINT) AS rank,
  from_resource, to_resource, n
FROM st ORDER BY n DESC, from_resource, to_resource LIMIT 20"""


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour, the most sessions open at the same moment, when that was first so, and how many were open at all.

    Openings and closings are counted per moment.  Their running balance is
    taken hour by hour, starting from the sessions that last into the hour.
    """
    s = host_sessions(spark, data_dir).select(F.unix_micros("session_start").alias("start"), F.unix_micros("session_end").alias("end"))
    hours = s.select("start", "end", F.explode(F.sequence(F.floor(F.col("start") / HOUR), F.floor(F.col("end") / HOUR))).alias("hour"))
    begin = F.greatest("start", F.col("hour") * HOUR)
    # A session is still open at its last moment, so it closes a microsecond later; closings after the hour don't matter.
    changes = hours.select("hour", F.inline(F.array(
        F.struct(begin.alias("at"), F.lit(1).alias("opened"), F.lit(1).alias("change")),
        F.struct((F.col("end") + 1).alias("at"), F.lit(0).alias("opened"), F.lit(-1).alias("change")))))
    moments = changes.where(F.col("at") < (F.col("hour") + 1) * HOUR).groupBy("hour", "at").agg(F.sum("opened").alias("opened"), F.sum("change").alias("change"))
    moments = running_sum(moments, by=["hour"], order=["at"], chunk=F.floor(F.col("at") / (60 * 1_000_000)), value="change", out="open")
    peak = F.max_by(F.struct("open", "at"), F.struct("open", -F.col("at")))
    return moments.groupBy("hour").agg(peak.alias("peak"), F.sum("opened").alias("sessions")).select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), F.col("peak.open").alias("peak_sessions"),
        F.timestamp_micros("peak.at").alias("peak_at"), "sessions")


CONCURRENT_SESSIONS_SQL = f"""WITH {_SESSIONS},
s AS (SELECT min(log_time) AS a, max(log_time) AS b FROM s3 GROUP BY host, session_no),
h AS (SELECT a, b, unnest(generate_series({utc_trunc('hour', 'a')}, b, INTERVAL 1 HOUR)) AS hour FROM s),
m AS (SELECT DISTINCT hour, greatest(a, hour) AS moment FROM h),
c AS (SELECT m.hour, moment, count(*) AS n FROM m JOIN h ON h.hour = m.hour AND h.a <= moment AND h.b >= moment GROUP BY ALL)
SELECT hour, max(n) AS peak_sessions, arg_max(moment, (n, -epoch_us(moment))) AS peak_at,
  (SELECT count(*) FROM h WHERE h.hour = c.hour) AS sessions
FROM c GROUP BY hour"""


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each outage of an offset: its clients, how many met a 503 and how many nothing else, and what failed most.

    Requests are first counted per hour of the outage, host and resource.
    """
    periods = outage_periods(spark, data_dir).select("tz", "period_start", "period_end")
    hours = periods.select("tz", "period_start", "period_end", F.explode(F.sequence("period_start", F.col("period_end") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    v = _timed(spark, data_dir, "tz", "status", "host_lc", "resource",
               derived={"host_lc": ascii_lower(F.col("host")), "resource": resource(F.col("path"))})
    failed = F.col("status") == 503
    sums = v.groupBy("tz", utc_hour(F.col("log_time")).alias("hour"), "host_lc", "resource").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(failed, 1)).alias("n_503"),
        F.min(F.when(failed, F.col("log_time"))).alias("first_503"), F.max(F.when(failed, F.col("log_time"))).alias("last_503"))
    hit = sums.join(hours, ["tz", "hour"])
    key = ["tz", "period_start", "period_end"]
    hosts = hit.groupBy(*key, "host_lc").agg(F.sum("requests").alias("requests"), F.sum("n_503").alias("n_503"),
                                             F.min("first_503").alias("first_503"), F.max("last_503").alias("last_503"))
    hosts = hosts.groupBy(*key).agg(
        F.min("first_503").alias("first_503"), F.max("last_503").alias("last_503"), F.count(F.lit(1)).alias("hosts"),
        F.count(F.when(F.col("n_503") > 0, 1)).alias("hosts_503"),
        F.count(F.when(F.col("n_503") == F.col("requests"), 1)).alias("hosts_unserved"))
    resources = hit.groupBy(*key, "resource").agg(F.sum("n_503").alias("top_resource_503"))
    most = top_k(resources, 1, [F.col("top_resource_503").desc(), F.col("resource")], by=key).drop("rank")
    return hosts.join(most.withColumnRenamed("resource", "top_resource"), key).select(
        *key, "first_503", "last_503", "hosts", "hosts_503", "hosts_unserved", "top_resource", "top_resource_503")


OUTAGE_IMPACT_SQL = f"""WITH p AS ({OUTAGE_PERIODS_SQL}),
{TIMED_CTE.strip()},
r AS (SELECT p.tz, period_start, period_end, {lower_ascii('host')} AS host, split_part(path, '?', 1) AS resource, status, log_time
      FROM p JOIN timed_ok t ON t.tz = p.tz AND log_time >= period_start AND log_time < period_end),
h AS (SELECT tz, period_start, host, bool_and(status = 503) AS unserved, bool_or(status = 503) AS failed FROM r GROUP BY ALL),
hs AS (SELECT tz, period_start, count(*) AS hosts, count(*) FILTER (WHERE failed) AS hosts_503,
         count(*) FILTER (WHERE unserved) AS hosts_unserved FROM h GROUP BY ALL),
f AS (SELECT tz, period_start, resource, count(*) AS n FROM r WHERE status = 503 GROUP BY ALL),
t AS (SELECT tz, period_start, first(resource ORDER BY n DESC, resource) AS top_resource, max(n) AS top_resource_503 FROM f GROUP BY ALL)
SELECT r.tz, r.period_start, period_end, min(log_time) FILTER (WHERE status = 503) AS first_503,
  max(log_time) FILTER (WHERE status = 503) AS last_503, hosts, hosts_503, hosts_unserved, top_resource, top_resource_503
FROM r JOIN hs USING (tz, period_start) JOIN t USING (tz, period_start)
GROUP BY r.tz, r.period_start, period_end, hosts, hosts_503, hosts_unserved, top_resource, top_resource_503"""
