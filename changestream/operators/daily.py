"""The daily load of the warehouse.

A load takes the records of one ingest day.  Most of its events happened on that day,
some on earlier ones.  Two tables are kept, both partitioned by event day:

- ``parts``: what each load brought for a day, counted per namespace and user;
- ``days``: changes, bot changes and editors per namespace.

A load replaces its own part of each day that it brings events for, then computes
these days anew from all their parts.  Other days are not touched.  Running a load
again, also after it failed halfway, gives the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import is_bot
from .events import timed_events

PARTS_DDL = "namespace bigint, user string, changes bigint, bot_changes bigint, day int, load int"
DAYS_DDL = "namespace bigint, changes bigint, bot_changes bigint, editors bigint, loads bigint, day int"


def _day(time) -> F.Column:
    """Days since 1970 (UTC)."""
    return F.floor(F.unix_seconds(time) / 86_400).cast("int")


def ingest_days(records: DataFrame) -> list[int]:
    """The days on which records reached the topic, in order."""
    return sorted(r[0] for r in records.select(_day("timestamp")).distinct().collect() if r[0] is not None)


def load_day(records: DataFrame, day: int, root: str) -> None:
    """Load the records of one ingest day into the tables below ``root``."""
    spark = records.sparkSession
    begin = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    stamp = F.col("timestamp")
    of_day = records.where((stamp >= F.lit(begin)) & (stamp < F.lit(begin + dt.timedelta(days=1))))
    events = timed_events(of_day, ("namespace", "user", "bot"))
    part = events.groupBy("namespace", "user", _day("event_time").alias("day")).agg(
        F.count("*").alias("changes"), F.count_if(is_bot(F.col("bot"))).alias("bot_changes")
    )
    replaced = lambda df, *keys: df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys)
    replaced(part.withColumn("load", F.lit(day)).hint("rebalance", "day"), "day", "load").parquet(f"{root}/parts")
    parts = spark.read.schema(PARTS_DDL).parquet(f"{root}/parts")
    touched = [r.day for r in parts.where(F.col("load") == day).select("day").distinct().collect()]
    days = parts.where(F.col("day").isin(touched)).groupBy("day", "namespace").agg(
        F.sum("changes").alias("changes"), F.sum("bot_changes").alias("bot_changes"),
        F.count_distinct("user").alias("editors"), F.count_distinct("load").alias("loads"),
    )
    replaced(days, "day").parquet(f"{root}/days")


def read_days(spark: SparkSession, root: str) -> DataFrame:
    """The table of all days: day, namespace, changes, bot_changes, editors, loads."""
    rows = spark.read.schema(DAYS_DDL).parquet(f"{root}/days")
    return rows.select(F.date_from_unix_date("day").alias("day"), "namespace", "changes", "bot_changes", "editors", "loads")
