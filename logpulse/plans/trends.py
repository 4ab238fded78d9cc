"""How traffic develops: clients that return, days that differ, totals that still change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.functions.parsing import ascii_lower
from logpulse.functions.timeparse import utc_day
from logpulse.operators.requests import timed_rows
from logpulse.operators.sequences import prior_max
from logpulse.plans.sqlparts import TIMED_CTE, lower_ascii, utc_date
from logpulse.sources.tables import raw_log_records

# Seconds of log time per chunk when searching one host's requests, of which at most one row a second is left.
SEARCH_CHUNK_SECONDS = 3600


def _timed(spark: SparkSession, data_dir: str, *cols: str, derived: dict[str, Column] | None = None) -> DataFrame:
    return timed_rows(raw_log_records(spark, data_dir), *cols, derived=derived)


def client_recovery_after_503(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offset and day of a 503: how many clients later got an answer, and after how many seconds.

    Each host's requests are reduced to one row per second.  The next
    success is then searched backwards in time, in chunks, so that a very
    busy host stays split over tasks.
    """
    status = F.col("status")
    v = _timed(spark, data_dir, "host_lc", "tz", "status", derived={"host_lc": ascii_lower(F.col("host"))})
    v = v.where((status == 503) | status.between(200, 399))
    per_zone = v.groupBy("host_lc", F.unix_seconds("log_time").alias("at"), "tz").agg(
        F.count(F.when(status == 503, 1)).alias("failures"), F.max(status != 503).alias("answered"))
    per_second = per_zone.groupBy("host_lc", "at").agg(
        F.max("answered").alias("answered"),
        F.collect_list(F.when(F.col("failures") > 0, F.struct("tz", "failures"))).alias("failed"))
    # Times counted backwards: the largest one before a row is the earliest success after it.
    back = per_second.select("host_lc", "failed", (-F.col("at")).alias("back"), F.when(F.col("answered"), -F.col("at")).alias("success"))
    found = prior_max(back, by=["host_lc"], order=["back"], chunk=F.floor(F.col("back") / SEARCH_CHUNK_SECONDS), value="success")
    failed = found.select((-F.col("back")).alias("at"), (F.col("back") - F.col("prior_max")).alias("wait"), F.inline("failed"))
    recovered = F.when(F.col("wait").isNotNull(), F.col("failures"))
    return failed.groupBy("tz", utc_day(F.timestamp_seconds("at")).alias("day")).agg(
        F.sum("failures").alias("failures"), F.coalesce(F.sum(recovered), F.lit(0)).alias("recovered"),
        (F.sum(recovered * F.col("wait")) / F.sum(recovered)).alias("mean_wait_seconds"),
        F.max("wait").cast("double").alias("max_wait_seconds"))


CLIENT_RECOVERY_AFTER_503_SQL = f"""WITH {TIMED_CTE},
v AS (SELECT {lower_ascii('host')} AS host, tz, status, log_time FROM timed_ok),
ok AS (SELECT DISTINCT host, log_time AS at FROM v WHERE status BETWEEN 200 AND 399),
w AS (SELECT f.tz, f.log_time, epoch(ok.at) - epoch(f.log_time) AS wait
      FROM (SELECT * FROM v WHERE status = 503) f ASOF LEFT JOIN ok ON f.host = ok.host AND f.log_time < ok.at)
SELECT tz, {utc_date('log_time')} AS day, count(*) AS failures, count(wait) AS recovered,
  CAST(avg(wait) AS DOUBLE) AS mean_wait_seconds, CAST(max(wait) AS DOUBLE) AS max_wait_seconds
FROM w GROUP BY ALL"""


def host_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the hosts first seen on a day, how many came back on each later day.

    Hosts become their sets of active days.  Equal sets are counted before
    they unfold into days, so requests are read once and never joined.
    """
    v = _timed(spark, data_dir, "host_lc", derived={"host_lc": ascii_lower(F.col("host"))})
    active = v.select("host_lc", utc_day(F.col("log_time")).alias("day")).distinct()
    sets = active.groupBy("host_lc").agg(F.array_sort(F.collect_list("day")).alias("days")).groupBy("days").agg(F.count(F.lit(1)).alias("n"))
    seen = sets.select(F.col("days")[0].alias("cohort_day"), "n", F.explode("days").alias("day"))
    counts = seen.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(F.sum("n").alias("hosts"))
    cohort = F.max("hosts").over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_hosts", cohort).withColumn("share", F.col("hosts") / F.col("cohort_hosts"))


HOST_RETENTION_COHORTS_SQL = f"""WITH {TIMED_CTE},
a AS (SELECT DISTINCT {lower_ascii('host')} AS host, {utc_date('log_time')} AS day FROM timed_ok),
c AS (SELECT host, min(day) AS cohort_day FROM a GROUP BY host),
n AS (SELECT cohort_day, count(*) AS cohort_hosts FROM c GROUP BY 1)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, count(*) AS hosts, cohort_hosts,
  count(*) / cohort_hosts AS share
FROM a JOIN c USING (host) JOIN n USING (cohort_day) GROUP BY cohort_day, day, cohort_hosts"""


def status_mix_shift(spark: SparkSession, data_dir: str, tolerance: float = 1e-9) -> DataFrame:
    """Per offset, its days ranked by how far their mix of status classes is from the usual one.

    The shift is half the sum of the differences between the day's and the
    offset's shares of each class, from 0 to 1.  Days whose shifts differ by
    less than ``tolerance`` share a rank.
    """
    v = _timed(spark, data_dir, "tz", "status")
    kind = F.when(F.col("status").between(100, 599), F.floor(F.col("status") / 100)).otherwise(0)
    classes = [F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in range(6)]
    days = v.withColumn("kind", kind).groupBy("tz", utc_day(F.col("log_time")).alias("day")).agg(F.count(F.lit(1)).alias("requests"), *classes)
    zone = Window.partitionBy("tz")
    apart = [F.abs(F.col(f"n_{k}") / F.col("requests") - F.sum(f"n_{k}").over(zone) / F.sum("requests").over(zone)) for k in range(6)]
    shifts = days.select("tz", "day", "requests", (sum(apart[1:], apart[0]) / 2).alias("shift"))
    greater = F.expr(f"count(*) OVER (PARTITION BY tz ORDER BY shift DESC RANGE BETWEEN UNBOUNDED PRECEDING AND {tolerance}D PRECEDING)")
    return shifts.withColumn("rank", greater + 1)


STATUS_MIX_SHIFT_SQL = f"""WITH {TIMED_CTE},
v AS (SELECT tz, {utc_date('log_time')} AS day, CASE WHEN status BETWEEN 100 AND 599 THEN status // 100 ELSE 0 END AS k FROM timed_ok),
k AS (SELECT unnest(range(0, 6)) AS k),
d AS (SELECT tz, day, count(*) AS requests FROM v GROUP BY ALL),
z AS (SELECT tz, sum(requests) AS total FROM d GROUP BY tz),
dk AS (SELECT tz, day, k, count(*) AS n FROM v GROUP BY ALL),
zk AS (SELECT tz, k, sum(n) AS n FROM dk GROUP BY ALL),
s AS (SELECT d.tz, d.day, d.requests, sum(abs(coalesce(dk.n, 0) / d.requests - coalesce(zk.n, 0) / z.total)) / 2 AS shift
      FROM d CROSS JOIN k JOIN z ON z.tz = d.tz LEFT JOIN dk ON dk.tz = d.tz AND dk.day = d.day AND dk.k = k.k
        LEFT JOIN zk ON zk.tz = d.tz AND zk.k = k.k
      GROUP BY ALL)
SELECT a.tz, a.day, a.requests, a.shift, 1 + count(b.day) AS rank
FROM s a LEFT JOIN s b ON a.tz = b.tz AND b.shift > a.shift + 1e-9 GROUP BY ALL"""


def daily_total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log day's totals per offset as they were known at the end of every day on which lines for it arrived."""
    v = _timed(spark, data_dir, "tz", "status", "timestamp")
    added = v.groupBy("tz", utc_day(F.col("log_time")).alias("day"), utc_day(F.col("timestamp")).alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("added"), F.count(F.when(F.col("status") == 503, 1)).alias("added_503"))
    so_far = Window.partitionBy("tz", "day").orderBy("arrival_day")
    return added.select("tz", "day", "arrival_day", "added", F.sum("added").over(so_far).alias("requests"), F.sum("added_503").over(so_far).alias("n_503"))


DAILY_TOTAL_REVISIONS_SQL = f"""WITH {TIMED_CTE},
a AS (SELECT tz, {utc_date('log_time')} AS day, {utc_date('"timestamp"')} AS arrival_day, count(*) AS added,
        count(*) FILTER (WHERE status = 503) AS added_503 FROM timed_ok GROUP BY ALL)
SELECT tz, day, arrival_day, added, CAST(sum(added) OVER w AS BIGINT) AS requests, CAST(sum(added_503) OVER w AS BIGINT) AS n_503
FROM a WINDOW w AS (PARTITION BY tz, day ORDER BY arrival_day)"""
