"""Loading parsed requests into tables.

Valid records go to a requests table partitioned by arrival day; records
whose line fails the format go to a quarantine table.  A load appends only
records that neither table holds yet, so loading the same records again,
or a day in several slices, leaves every record exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.parsing import PARSED_FIELDS
from logpulse.functions.timeparse import utc_day
from logpulse.operators.requests import RECORD_KEY, distinct_records, raw_topic, with_parsed
from logpulse.plans.sqlparts import RECORDS_CTE, utc_date
from logpulse.session import new_subfolder
from logpulse.sources.tables import raw_log_records

REQUEST_COLUMNS = [*RECORD_KEY, "arrival_day", *PARSED_FIELDS]


def _new_records(records: DataFrame, table: str) -> DataFrame:
    """The records that the table does not hold; only its partitions of their arrival days are read."""
    spark = records.sparkSession
    try:
        loaded = spark.read.parquet(table)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return records
    days = [row.arrival_day for row in records.select("arrival_day").distinct().collect()]
    return records.join(loaded.where(F.col("arrival_day").isin(days)).select(*RECORD_KEY), RECORD_KEY, "left_anti")


def _append(df: DataFrame, path: str) -> None:
    _new_records(df, path).write.mode("append").partitionBy("arrival_day").parquet(path)


def load_parsed_requests(raw: DataFrame, requests_path: str, quarantine_path: str) -> None:
    """Parse raw-topic records once and write valid ones and rejects to their tables.

    All parsed fields are needed, so copies are removed first, while a record
    is still only its line.  The line itself is kept on only for rejects.
    """
    records = raw_topic(raw).withColumn("arrival_day", utc_day(F.col("timestamp")))
    p = with_parsed(distinct_records(records.select(*RECORD_KEY, "arrival_day", "value")))
    p = p.withColumn("value", F.when(~F.col("is_valid"), F.col("value"))).persist()
    try:
        _append(p.where("is_valid").select(*REQUEST_COLUMNS), requests_path)
        _append(p.where(~F.col("is_valid")).select(*RECORD_KEY, "value", "arrival_day"), quarantine_path)
    finally:
        p.unpersist()


def parsed_requests_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw topic's parsed requests into fresh tables and return the requests table."""
    run = new_subfolder(spark, "parsed-requests")
    load_parsed_requests(raw_log_records(spark, data_dir), f"{run}/requests", f"{run}/quarantine")
    return spark.read.parquet(f"{run}/requests").select(*REQUEST_COLUMNS)


PARSED_REQUESTS_LOAD_SQL = f"""WITH {RECORDS_CTE}
SELECT topic, "partition", "offset", {utc_date('"timestamp"')} AS arrival_day, host, ident, auth_user, time_text,
  tz, method, path, protocol, status, bytes
FROM valid"""
