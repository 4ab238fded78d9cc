"""From raw topic records to typed requests.

A landed raw topic may hold the same record more than once (a micro-batch
landed twice gives rows identical in every column), so every job counts one
row per (topic, partition, offset).  The operators here parse first and
de-duplicate last, on the narrow set of columns a job needs: the regular
expression runs in the map stage, and the shuffle that removes copies moves
a few small columns per record rather than the whole log line.  Spark's
partial aggregation also drops copies that sit in the same input split
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions.parsing import (PARSED_FIELDS, fields_from_parts, rewrite_line, split_rewrite,
                                        zone_status_label)
from logpulse.functions.timeparse import lag_seconds, log_time

RECORD_KEY = ["topic", "partition", "offset"]
DEFAULT_RAW_TOPIC = "raw_access_logs"


def topic_is(topic: str) -> Column:
    """Topic equal to ``topic`` ignoring letter case."""
    return F.lower(F.col("topic")) == topic.lower()


def topic_matches(pattern: str) -> Column:
    """Whole topic name matching a regular expression, ignoring letter case."""
    return F.col("topic").rlike(f"(?i)^(?:{pattern})$")


def raw_topic(raw: DataFrame, topic: str = DEFAULT_RAW_TOPIC) -> DataFrame:
    """Rows of the raw table whose topic equals ``topic`` ignoring case; copies still present."""
    return raw.where(topic_is(topic))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) of a projection of raw records.

    Copies of a landed record are identical in every column, and every
    other column of ``df`` is computed from its row, so removing whole-row
    duplicates keeps exactly one row per key.  A whole-row ``distinct`` is a
    hash aggregate (partial per task, then final); dropping duplicates by
    the key alone would carry the other columns in ``first`` buffers, which
    Spark runs as a slower sort-based aggregate.
    """
    return df.distinct()


def once_per_row(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` holding ``expr``, evaluated exactly once per row.

    Catalyst copies a projected expression into every filter it pushes
    below the projection, and into every later expression that uses it.
    For an expensive expression such as a regular-expression pass that
    would repeat the work; producing it from a one-element ``explode``
    makes it a generated column, which nothing is pushed below.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def with_parsed(df: DataFrame, line_col: str = "value") -> DataFrame:
    """Add the ten parsed fields and ``is_valid`` for the line in ``line_col``.

    The line's regular expression runs once per row; the fields are cut
    from its result with cheap string functions.
    """
    staged = once_per_row(df, "_rw", rewrite_line(F.col(line_col)))
    staged = once_per_row(staged, "_split", split_rewrite(F.col("_rw"), F.col(line_col)))
    parsed = staged.select(*df.columns, fields_from_parts(F.col("_split")).alias("_req"))
    return parsed.select(*df.columns, *[F.col(f"_req.{c}").alias(c) for c in PARSED_FIELDS + ["is_valid"]])


def with_log_time(df: DataFrame) -> DataFrame:
    """Add ``log_time`` (from ``time_text`` and ``tz``), computed once per row even under filters."""
    return once_per_row(df, "log_time", log_time(F.col("time_text"), F.col("tz")))


def parse_access_log(raw: DataFrame, topic: str = DEFAULT_RAW_TOPIC) -> DataFrame:
    """One row per distinct raw record with its parsed fields and validity flag."""
    recs = with_parsed(raw_topic(raw, topic))
    return distinct_records(recs.select(*RECORD_KEY, *PARSED_FIELDS, "is_valid"))


def valid_rows(raw: DataFrame, *columns: str, topic: str = DEFAULT_RAW_TOPIC,
               derived: dict[str, Column] | None = None, unique: bool = False) -> DataFrame:
    """Valid requests with only ``columns`` besides the record key, one row per distinct record.

    A column is a raw or parsed column, ``log_time``, or a name in
    ``derived`` mapped to an expression over those.  Parsing, the validity
    filter and every derived expression run before the de-duplication
    shuffle, and only the named columns travel through it.  Computed
    columns are evaluated once per row, even when a later filter on them is
    pushed below the de-duplication.  ``unique=True`` states that ``raw``
    already holds one row per record (such as a stream de-duplicated
    upstream), which saves the de-duplication shuffle.
    """
    recs = with_parsed(raw_topic(raw, topic)).where("is_valid")
    plain, computed = [], []
    for c in columns:
        if c in RECORD_KEY:
            continue
        if derived and c in derived:
            computed.append(derived[c].alias(c))
        elif c == "log_time":
            computed.append(log_time(F.col("time_text"), F.col("tz")).alias(c))
        else:
            plain.append(c)
    if computed:
        recs = once_per_row(recs, "_derived", F.struct(*computed))
        cols = [F.col(c) if c in plain else F.col(f"_derived.{c}").alias(c)
                for c in columns if c not in RECORD_KEY]
    else:
        cols = [F.col(c) for c in plain]
    out = recs.select(*RECORD_KEY, *cols)
    return out if unique else distinct_records(out)


def valid_requests(raw: DataFrame, topic: str = DEFAULT_RAW_TOPIC) -> DataFrame:
    """Rows of ``parse_access_log`` that parsed, without the flag."""
    return valid_rows(raw, *PARSED_FIELDS, topic=topic)


def zone_status_pairs(raw: DataFrame, topic: str = DEFAULT_RAW_TOPIC) -> DataFrame:
    """Each valid request as its (tz, status) key and the changelog label of that key."""
    v = valid_rows(raw, "tz", "status", topic=topic)
    return v.select(*RECORD_KEY, "tz", "status", zone_status_label(F.col("tz"), F.col("status")).alias("label"))


def request_time_utc(raw: DataFrame, topic: str = DEFAULT_RAW_TOPIC) -> DataFrame:
    """Each valid request's UTC log time and how many seconds later it reached the topic."""
    v = valid_rows(raw, "time_text", "tz", "log_time", "timestamp", topic=topic)
    return v.select(*RECORD_KEY, "time_text", "tz", "log_time",
                    lag_seconds(F.col("timestamp"), F.col("log_time")).alias("lag_seconds"))


def timed_rows(raw: DataFrame, *columns: str, topic: str = DEFAULT_RAW_TOPIC,
               derived: dict[str, Column] | None = None) -> DataFrame:
    """Valid requests with a non-null ``log_time``, the named columns and ``log_time``."""
    cols = [c for c in columns if c != "log_time"] + ["log_time"]
    return valid_rows(raw, *cols, topic=topic, derived=derived).where(F.col("log_time").isNotNull())
