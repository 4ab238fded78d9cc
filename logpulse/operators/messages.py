"""The result changelog: message routing, unpacking and rendering.

Result messages carry running totals as text, such as
``[(-0500+503,8), (+0530+503,4)]``: a list of (label, total) entries where
the label is a UTC offset, a plus sign and an HTTP status.  Totals are
absolute, so folding the changelog means keeping the latest total per key,
never adding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.operators.requests import once_per_row

COUNTS_TYPE = "TimeZoneResponseCodeCounts"
TOP_TYPE = "TopTimeZone503"
RESULT_TOPIC = "access_log_results"

# View name of each message type.
VIEWS = {COUNTS_TYPE: "counts", TOP_TYPE: "top_503"}


def route(results: DataFrame, topic: str = RESULT_TOPIC) -> DataFrame:
    """Messages of the result topic that a consumer can fold, each tagged with its view.

    Null keys or values, empty lists ``[]`` and unknown message types are
    dropped; key comparison is case-sensitive.
    """
    view = F.when(F.col("key") == COUNTS_TYPE, F.lit(VIEWS[COUNTS_TYPE])).when(
        F.col("key") == TOP_TYPE, F.lit(VIEWS[TOP_TYPE]))
    kept = results.withColumn("key", F.col("key").cast("string")).where((F.col("topic") == topic) & F.col("key").isNotNull() & F.col("value").isNotNull()
                         & (F.col("value") != "[]") & F.col("key").isin(COUNTS_TYPE, TOP_TYPE))
    return kept.select("partition", "offset", "timestamp", "key", "value", view.alias("view"))


# One list entry: an optional opening parenthesis, the label (offset text, a plus sign
# and the status) before the first comma, the total, an optional closing parenthesis.
ENTRY_PARTS = r"^\(?([^,]*)\+([0-9]+),([+-]?[0-9]+)\)?$"


def unpack(routed: DataFrame) -> DataFrame:
    """One row per usable (tz, status, total) entry of each message, with its 1-based list position.

    The list brackets are removed and the text split on ``", "``; an entry
    ``(K,T)`` is kept when it has a comma, T is an integer and K ends in a
    plus sign and an integer status; tz is the text of K before that last
    plus sign.  Positions count skipped entries too.  The entry pattern is
    applied once per entry, before the filter on its result.
    """
    inner = F.regexp_replace(F.col("value"), r"^\[|\]$", "")
    exploded = routed.select("partition", "offset", "timestamp", F.col("key").alias("message_type"),
                             F.posexplode(F.split(inner, ", ")).alias("pos", "entry"))
    e = F.col("entry")
    parts = F.struct(F.regexp_extract(e, ENTRY_PARTS, 1).alias("tz"),
                     F.regexp_extract(e, ENTRY_PARTS, 2).alias("status"),
                     F.regexp_extract(e, ENTRY_PARTS, 3).alias("total"))
    staged = once_per_row(exploded, "_e", parts)
    out = staged.select(
        "partition", "offset", "timestamp", "message_type",
        (F.col("pos") + 1).cast("int").alias("entry_pos"),
        F.col("_e.tz").alias("tz"),
        F.col("_e.status").try_cast("int").alias("status"),
        F.col("_e.total").try_cast("bigint").alias("total"),
    )
    return out.where(F.col("total").isNotNull() & F.col("status").isNotNull())


def render_list(entries: Column) -> Column:
    """Text of a list of (label, total) structs, as ``[(label,total), (label,total)]``."""
    parts = F.transform(entries, lambda e: F.concat(F.lit("("), e.getField("label"), F.lit(","),
                                                    e.getField("total").cast("string"), F.lit(")")))
    return F.concat(F.lit("["), F.array_join(parts, ", "), F.lit("]"))
