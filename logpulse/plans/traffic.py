"""Jobs about who sends traffic, what they ask for and how much is served.

Client hosts are compared ignoring ASCII letter case and reported in lower
case.  One host may send a large share of all requests, so every per-host
figure is an aggregate with a partial (map-side) step: a hot host costs one
row per task before the shuffle, never a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.parsing import ascii_lower, referrer_agent, referrer_site, referring_page, resource, section
from logpulse.functions.timeparse import local_hour, log_time, utc_day, utc_hour, utc_minute
from logpulse.operators.ranking import top_k
from logpulse.operators.requests import valid_rows
from logpulse.plans.sqlparts import RECORDS_CTE, SUFFIX_RE, TIMED_CTE, TIME_RE, lower_ascii, utc_date, utc_trunc
from logpulse.session import shared_folder
from logpulse.sources.tables import raw_log_records


def _host() -> dict[str, Column]:
    return {"host_lc": ascii_lower(F.col("host"))}


def _resource() -> dict[str, Column]:
    return {"resource": resource(F.col("path"))}


def _log_day() -> dict[str, Column]:
    return {"day": utc_day(log_time(F.col("time_text"), F.col("tz")))}


def _valid(spark: SparkSession, data_dir: str, *cols: str, derived: dict[str, Column] | None = None) -> DataFrame:
    return valid_rows(raw_log_records(spark, data_dir), *cols, derived=derived)


def _count() -> Column:
    return F.count(F.lit(1))


# --------------------------------------------------------------------------
# Rankings
# --------------------------------------------------------------------------

def top_hosts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k client hosts sending the most valid requests."""
    v = _valid(spark, data_dir, "host_lc", derived=_host())
    c = v.groupBy(F.col("host_lc").alias("host")).agg(_count().alias("requests"))
    return top_k(c, k, [F.col("requests").desc(), F.col("host")]).select("rank", "host", "requests")


TOP_HOSTS_SQL = f"""WITH {RECORDS_CTE},
c AS (SELECT {lower_ascii('host')} AS host, count(*) AS requests FROM valid GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, host) AS BIGINT) AS rank, host, requests
FROM c ORDER BY requests DESC, host LIMIT 10"""


def top_paths(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most requested resources, query strings ignored."""
    v = _valid(spark, data_dir, "resource", derived=_resource())
    c = v.groupBy("resource").agg(_count().alias("requests"))
    return top_k(c, k, [F.col("requests").desc(), F.col("resource")]).select("rank", "resource", "requests")


TOP_PATHS_SQL = f"""WITH {RECORDS_CTE},
c AS (SELECT split_part(path, '?', 1) AS resource, count(*) AS requests FROM valid GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, resource) AS BIGINT) AS rank, resource, requests
FROM c ORDER BY requests DESC, resource LIMIT 10"""


def top_404_paths(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k resources most often answered 404, with how many distinct hosts asked."""
    v = _valid(spark, data_dir, "resource", "host_lc", "status", derived={**_resource(), **_host()})
    v = v.where(F.col("status") == 404)
    c = v.groupBy("resource").agg(_count().alias("misses"), F.countDistinct("host_lc").alias("hosts"))
    return top_k(c, k, [F.col("misses").desc(), F.col("resource")]).select("rank", "resource", "misses", "hosts")


TOP_404_PATHS_SQL = f"""WITH {RECORDS_CTE},
c AS (SELECT split_part(path, '?', 1) AS resource, count(*) AS misses,
        count(DISTINCT {lower_ascii('host')}) AS hosts
      FROM valid WHERE status = 404 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY misses DESC, resource) AS BIGINT) AS rank, resource, misses, hosts
FROM c ORDER BY misses DESC, resource LIMIT 10"""


def top_hosts_per_zone(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every offset, the k hosts sending the most valid requests."""
    v = _valid(spark, data_dir, "tz", "host_lc", derived=_host())
    c = v.groupBy("tz", F.col("host_lc").alias("host")).agg(_count().alias("requests"))
    return top_k(c, k, [F.col("requests").desc(), F.col("host")], by=["tz"]).select(
        "tz", "rank", "host", "requests")


TOP_HOSTS_PER_ZONE_SQL = f"""WITH {RECORDS_CTE},
c AS (SELECT tz, {lower_ascii('host')} AS host, count(*) AS requests FROM valid GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY tz ORDER BY requests DESC, host) AS rank FROM c)
SELECT tz, CAST(rank AS BIGINT) AS rank, host, requests FROM r WHERE rank <= 3"""


def top_503_per_day(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each UTC day of log time, the k offsets with the most 503 responses."""
    v = _valid(spark, data_dir, "day", "tz", "status", derived=_log_day())
    v = v.where((F.col("status") == 503) & F.col("day").isNotNull())
    c = v.groupBy("day", "tz").agg(_count().alias("n_503"))
    return top_k(c, k, [F.col("n_503").desc(), F.col("tz")], by=["day"]).select("day", "rank", "tz", "n_503")


TOP_503_PER_DAY_SQL = f"""WITH {TIMED_CTE},
c AS (SELECT {utc_date('log_time')} AS day, tz, count(*) AS n_503 FROM timed_ok WHERE status = 503 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_503 DESC, tz) AS rank FROM c)
SELECT day, CAST(rank AS BIGINT) AS rank, tz, n_503 FROM r WHERE rank <= 5"""


# --------------------------------------------------------------------------
# Hosts
# --------------------------------------------------------------------------

def distinct_hosts_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct client hosts and requests per offset."""
    v = _valid(spark, data_dir, "tz", "host_lc", derived=_host())
    return v.groupBy("tz").agg(F.countDistinct("host_lc").alias("hosts"), _count().alias("requests"))


DISTINCT_HOSTS_PER_ZONE_SQL = f"""WITH {RECORDS_CTE}
SELECT tz, count(DISTINCT {lower_ascii('host')}) AS hosts, count(*) AS requests FROM valid GROUP BY tz"""


def approx_distinct_hosts_per_zone(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct hosts per offset (HyperLogLog++), with the exact request count.

    Each task keeps one fixed-size sketch per offset, so the estimate needs
    no shuffle of host names at all, however many hosts there are.
    """
    v = _valid(spark, data_dir, "tz", "host_lc", derived=_host())
    return v.groupBy("tz").agg(F.approx_count_distinct("host_lc", rsd).alias("hosts_estimate"),
                               _count().alias("requests"))


def bytes_served_by_host_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes served per host and UTC day of log time."""
    v = _valid(spark, data_dir, "host_lc", "day", "bytes", derived={**_host(), **_log_day()})
    v = v.where(F.col("day").isNotNull())
    return v.groupBy(F.col("host_lc").alias("host"), "day").agg(
        _count().alias("requests"), F.try_sum("bytes").alias("bytes"))


BYTES_SERVED_BY_HOST_DAY_SQL = f"""WITH {TIMED_CTE}
SELECT {lower_ascii('host')} AS host, {utc_date('log_time')} AS day, count(*) AS requests,
  CAST(sum(bytes) AS BIGINT) AS bytes
FROM timed_ok GROUP BY 1, 2"""


def host_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: first and last log time, active UTC days and requests."""
    v = _valid(spark, data_dir, "host_lc", "log_time", derived=_host()).where(F.col("log_time").isNotNull())
    return v.groupBy(F.col("host_lc").alias("host")).agg(
        F.min("log_time").alias("first_seen"), F.max("log_time").alias("last_seen"),
        F.countDistinct(utc_day(F.col("log_time"))).alias("active_days"), _count().alias("requests"))


HOST_FIRST_LAST_SEEN_SQL = f"""WITH {TIMED_CTE}
SELECT {lower_ascii('host')} AS host, min(log_time) AS first_seen, max(log_time) AS last_seen,
  count(DISTINCT {utc_date('log_time')}) AS active_days, count(*) AS requests
FROM timed_ok GROUP BY 1"""


def new_hosts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hosts were first seen on each UTC day."""
    first = host_first_last_seen(spark, data_dir)
    return first.groupBy(utc_day(F.col("first_seen")).alias("day")).agg(_count().alias("new_hosts"))


NEW_HOSTS_PER_DAY_SQL = f"""WITH {TIMED_CTE},
f AS (SELECT {lower_ascii('host')} AS host, min(log_time) AS first_seen FROM timed_ok GROUP BY 1)
SELECT {utc_date('first_seen')} AS day, count(*) AS new_hosts FROM f GROUP BY 1"""


def scanner_hosts(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Hosts that got 404 for at least ``threshold`` distinct resources."""
    v = _valid(spark, data_dir, "host_lc", "resource", "status", derived={**_host(), **_resource()})
    agg = v.groupBy(F.col("host_lc").alias("host")).agg(
        F.countDistinct(F.when(F.col("status") == 404, F.col("resource"))).alias("missing_resources"),
        _count().alias("requests"))
    return agg.where(F.col("missing_resources") >= threshold)


SCANNER_HOSTS_SQL = f"""WITH {RECORDS_CTE},
a AS (SELECT {lower_ascii('host')} AS host,
        count(DISTINCT CASE WHEN status = 404 THEN split_part(path, '?', 1) END) AS missing_resources,
        count(*) AS requests
      FROM valid GROUP BY 1)
SELECT * FROM a WHERE missing_resources >= 20"""


def heavy_hitter_hosts(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Hosts sending at least ``share`` of all valid requests, with their request counts.

    Counts are exact: a partial aggregate per task, one shuffle of one row
    per (task, host), and the total as a scalar subquery.
    """
    v = _valid(spark, data_dir, "host_lc", derived=_host())
    counts = v.groupBy(F.col("host_lc").alias("host")).agg(_count().alias("requests_estimate"))
    total = v.agg(_count()).scalar()
    return counts.where(F.col("requests_estimate") >= F.lit(share) * total)


def rate_limit_violations(spark: SparkSession, data_dir: str, limit: int = 30) -> DataFrame:
    """(host, UTC minute of log time) pairs with more than ``limit`` valid requests."""
    v = _valid(spark, data_dir, "host_lc", "minute",
               derived={**_host(), "minute": utc_minute(log_time(F.col("time_text"), F.col("tz")))})
    v = v.where(F.col("minute").isNotNull())
    c = v.groupBy(F.col("host_lc").alias("host"), F.col("minute").alias("window_start")).agg(
        _count().alias("requests"))
    return c.where(F.col("requests") > limit)


RATE_LIMIT_VIOLATIONS_SQL = f"""WITH {TIMED_CTE},
c AS (SELECT {lower_ascii('host')} AS host, timezone('UTC', date_trunc('minute', timezone('UTC', log_time))) AS window_start,
        count(*) AS requests FROM timed_ok GROUP BY 1, 2)
SELECT * FROM c WHERE requests > 30"""


# --------------------------------------------------------------------------
# Combined-format fields
# --------------------------------------------------------------------------

def user_agent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid Combined-format requests and distinct hosts per exact user-agent text."""
    v = _valid(spark, data_dir, "agent", "host_lc",
               derived={**_host(), "agent": referrer_agent(F.col("value")).getField("agent")})
    v = v.where(F.col("agent").isNotNull())
    return v.groupBy("agent").agg(_count().alias("requests"), F.countDistinct("host_lc").alias("hosts"))


_REF_AGENT_CTE = f"""ra AS (
  SELECT *, CASE WHEN regexp_matches(value, '{SUFFIX_RE}') THEN regexp_extract(value, '{SUFFIX_RE}',
      ['a', 'b', 'c', 'd', 'e', 'f', 'g', 'h', 'i', 'j', 'k', 'referrer', 'agent']) END AS x
  FROM valid)"""

USER_AGENT_COUNTS_SQL = f"""WITH {RECORDS_CTE}, {_REF_AGENT_CTE}
SELECT x.agent AS agent, count(*) AS requests, count(DISTINCT {lower_ascii('host')}) AS hosts
FROM ra WHERE x.agent IS NOT NULL GROUP BY 1"""


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests per referring site (host part of a URL referrer, lower-cased)."""
    v = _valid(spark, data_dir, "site",
               derived={"site": referrer_site(referrer_agent(F.col("value")).getField("referrer"))})
    return v.where(F.col("site").isNotNull()).groupBy("site").agg(_count().alias("requests"))


REFERRER_HOSTS_SQL = f"""WITH {RECORDS_CTE}, {_REF_AGENT_CTE}
SELECT lower(regexp_extract(x.referrer, '://([^/?:]*)', 1)) AS site, count(*) AS requests
FROM ra WHERE x.referrer LIKE '%://%' GROUP BY 1"""


def broken_links(spark: SparkSession, data_dir: str, site: str = "https://www.example.com") -> DataFrame:
    """Pages of ``site`` that link to missing resources, with how often and by how many hosts the links were followed.

    A resource is missing when its last 404 is later than every answer with
    status 200 to 399, whoever asked, so links that work again are left out.
    """
    missed = F.col("status") == 404
    page = F.when(missed, referring_page(referrer_agent(F.col("value")).getField("referrer"), site))
    v = _valid(spark, data_dir, "resource", "page", "host_lc", "status", "log_time",
               derived={**_resource(), "page": page, "host_lc": F.when(missed, ascii_lower(F.col("host")))})
    v = v.where((missed | F.col("status").between(200, 399)) & F.col("log_time").isNotNull())
    shared_folder(spark)
    # Sums per host come first, so a hot resource or page is a few rows a task; both uses below read the written links.
    links = (v.groupBy("resource", "page", "host_lc")
             .agg(_count().alias("hits"), F.max(F.when(missed, F.col("log_time"))).alias("last_404"),
                  F.max(F.when(~missed, F.col("log_time"))).alias("last_found"))
             .groupBy("resource", "page")
             .agg(F.sum("hits").alias("hits"), F.count("host_lc").alias("hosts"), F.max("last_404").alias("last_404"),
                  F.max("last_found").alias("last_found")).checkpoint())
    missing = links.groupBy("resource").agg(F.max("last_404").alias("gone"), F.max("last_found").alias("found")).where(
        F.col("gone").isNotNull() & (F.col("found").isNull() | (F.col("gone") > F.col("found"))))
    return links.where(F.col("page").isNotNull()).join(missing, "resource", "left_semi").select(
        "page", "resource", "hits", "hosts", "last_404")


BROKEN_LINKS_SQL = f"""WITH {TIMED_CTE}, {_REF_AGENT_CTE.replace('FROM valid', 'FROM timed_ok')},
asked AS (
  SELECT split_part(path, '?', 1) AS resource, status, log_time, {lower_ascii('host')} AS host,
    CASE WHEN starts_with(x.referrer, 'https://www.example.com')
      THEN coalesce(nullif(split_part(substr(x.referrer, 24), '?', 1), ''), '/') END AS page
  FROM ra),
missing AS (
  SELECT resource FROM asked GROUP BY 1
  HAVING max(log_time) FILTER (status = 404)
    > coalesce(max(log_time) FILTER (status BETWEEN 200 AND 399), TIMESTAMPTZ '0001-01-01 00:00:00+00'))
SELECT page, resource, count(*) AS hits, count(DISTINCT host) AS hosts, max(log_time) AS last_404
FROM asked SEMI JOIN missing USING (resource) WHERE status = 404 AND page IS NOT NULL GROUP BY ALL"""

BOT_PATTERN = "(?i)(bot|crawl|spider)"


def bot_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of log time, the share of valid requests whose agent declares a robot."""
    v = _valid(spark, data_dir, "day", "is_bot",
               derived={**_log_day(),
                        "is_bot": F.coalesce(referrer_agent(F.col("value")).getField("agent").rlike(BOT_PATTERN),
                                             F.lit(False))})
    v = v.where(F.col("day").isNotNull())
    agg = v.groupBy("day").agg(_count().alias("requests"), F.count(F.when(F.col("is_bot"), 1)).alias("bot_requests"))
    return agg.select("*", (F.col("bot_requests") / F.col("requests")).alias("share"))


BOT_TRAFFIC_SHARE_SQL = f"""WITH {TIMED_CTE},
ra AS (SELECT *, CASE WHEN regexp_matches(value, '{SUFFIX_RE}') THEN regexp_extract(value, '{SUFFIX_RE}',
      ['a', 'b', 'c', 'd', 'e', 'f', 'g', 'h', 'i', 'j', 'k', 'referrer', 'agent']) END AS x FROM timed_ok),
a AS (SELECT {utc_date('log_time')} AS day, count(*) AS requests,
        count(*) FILTER (WHERE regexp_matches(x.agent, '(?i)(bot|crawl|spider)')) AS bot_requests
      FROM ra GROUP BY 1)
SELECT *, bot_requests / requests AS share FROM a"""


# --------------------------------------------------------------------------
# Profiles
# --------------------------------------------------------------------------

def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests and 503s per offset and local hour of day as written in the line."""
    v = _valid(spark, data_dir, "tz", "local_hour", "status", derived={"local_hour": local_hour(F.col("time_text"))})
    v = v.where(F.col("local_hour").isNotNull())
    return v.groupBy("tz", "local_hour").agg(_count().alias("n"),
                                             F.count(F.when(F.col("status") == 503, 1)).alias("n_503"))


LOCAL_HOUR_PROFILE_SQL = f"""WITH {RECORDS_CTE},
h AS (SELECT tz, status, CAST(substr(time_text, 13, 2) AS INTEGER) AS local_hour FROM valid
      WHERE regexp_matches(time_text, '{TIME_RE}'))
SELECT tz, local_hour, count(*) AS n, count(*) FILTER (WHERE status = 503) AS n_503
FROM h WHERE local_hour <= 23 GROUP BY 1, 2"""


def zone_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offset and UTC day: requests, bytes, 503 responses and distinct hosts."""
    v = _valid(spark, data_dir, "tz", "day", "bytes", "status", "host_lc", derived={**_host(), **_log_day()})
    v = v.where(F.col("day").isNotNull())
    return v.groupBy("tz", "day").agg(
        _count().alias("requests"), F.try_sum("bytes").alias("bytes"),
        F.count(F.when(F.col("status") == 503, 1)).alias("n_503"),
        F.countDistinct("host_lc").alias("hosts"))


ZONE_DAILY_SUMMARY_SQL = f"""WITH {TIMED_CTE}
SELECT tz, {utc_date('log_time')} AS day, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes,
  count(*) FILTER (WHERE status = 503) AS n_503, count(DISTINCT {lower_ascii('host')}) AS hosts
FROM timed_ok GROUP BY 1, 2"""


def section_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, 4xx, 5xx and bytes per site section (resource text before its second ``/``)."""
    v = _valid(spark, data_dir, "section", "status", "bytes",
               derived={"section": section(resource(F.col("path")))})
    s = F.col("status")
    return v.groupBy("section").agg(
        _count().alias("requests"),
        F.count(F.when((s >= 400) & (s <= 499), 1)).alias("n_4xx"),
        F.count(F.when((s >= 500) & (s <= 599), 1)).alias("n_5xx"),
        F.try_sum("bytes").alias("bytes"))


SECTION_TRAFFIC_SQL = f"""WITH {RECORDS_CTE},
s AS (SELECT *, split_part(path, '?', 1) AS resource FROM valid),
t AS (SELECT *, CASE WHEN length(resource) - length(replace(resource, '/', '')) >= 2
                     THEN split_part(resource, '/', 1) || '/' || split_part(resource, '/', 2)
                     ELSE resource END AS section FROM s)
SELECT section, count(*) AS requests, count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS n_4xx,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_5xx, CAST(sum(bytes) AS BIGINT) AS bytes
FROM t GROUP BY 1"""


def bytes_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per status and power-of-two size bucket.

    The bucket is 0 for size 0, else the bit length k of the size, so that
    2^(k-1) <= bytes < 2^k.
    """
    v = _valid(spark, data_dir, "status", "bytes")
    bucket = F.when(F.col("bytes") == 0, F.lit(0)).otherwise(F.length(F.bin(F.col("bytes")))).cast("int")
    return v.groupBy("status", bucket.alias("bucket")).agg(_count().alias("n"), F.try_sum("bytes").alias("bytes"))


BYTES_HISTOGRAM_SQL = f"""WITH {RECORDS_CTE}
SELECT status, CAST(CASE WHEN bytes = 0 THEN 0 ELSE length(bin(bytes)) END AS INTEGER) AS bucket,
  count(*) AS n, CAST(sum(bytes) AS BIGINT) AS bytes
FROM valid GROUP BY 1, 2"""


def bytes_quantiles_by_status(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response size per status.

    ``percentile_approx`` keeps a mergeable sketch per task; with the default
    accuracy the rank error is at most 1/10000 of the group size.
    """
    v = _valid(spark, data_dir, "status", "bytes")
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    agg = v.groupBy("status").agg(_count().alias("requests"), q.alias("q"))
    return agg.select("status", "requests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def zone_hour_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes served per offset and UTC hour of log time; a sum beyond 2^63-1 is null."""
    v = valid_rows(raw_log_records(spark, data_dir), "tz", "log_time", "bytes").where(F.col("log_time").isNotNull())
    return v.groupBy("tz", utc_hour(F.col("log_time")).alias("hour")).agg(
        _count().alias("requests"), F.try_sum("bytes").alias("bytes"))


ZONE_HOUR_BYTES_SQL = f"""WITH {TIMED_CTE}
SELECT tz, {utc_trunc('hour', 'log_time')} AS hour, count(*) AS requests, TRY_CAST(sum(bytes) AS BIGINT) AS bytes
FROM timed_ok GROUP BY ALL"""
