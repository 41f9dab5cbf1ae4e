"""A typed events table: the topic parsed once, for reports that run often.

Parsing the JSON payload is the dominant cost of every report over the raw
topic (tens of microseconds per record per core, against well under one for
reading a few typed columns).  A team that runs many reports over the same
topic parses it once into this table, partitioned by event date, and feeds
the operators from it: each report then reads only the columns it needs, and
date filters prune whole partitions.  The table holds every record, so the
reports built on it return exactly what they return over the raw topic.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import EVENT_FIELDS, lenient_fields
from ..operators.events import payload_text, with_bot_flag, with_event_time
from . import common

MS_PER_DAY = 86_400_000


def events_frame(records: DataFrame) -> DataFrame:
    """Every record parsed: record position, ingest time, the seven fields,
    ``is_bot``, ``event_time`` and ``event_date`` (UTC day of the event,
    null when untimed)."""
    # the record's own ``timestamp`` (ingest time) is renamed, so the event's
    # ``timestamp`` field keeps its name; the parsed struct gets its own
    # projection so the parser runs once per record
    parsed = records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("ingest_time"),
        lenient_fields(payload_text(records), EVENT_FIELDS).alias("_e"),
    )
    events = parsed.select(
        "partition", "offset", "ingest_time", *[F.col(f"_e.{f}").alias(f) for f in EVENT_FIELDS]
    )
    events = with_event_time(with_bot_flag(events))
    day = F.date_from_unix_date(F.floor(F.unix_millis(F.col("event_time")) / MS_PER_DAY).cast("int"))
    return events.withColumn("event_date", day)


def build_events_table(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Parse the topic once and write the events table, partitioned by
    ``event_date``; returns its folder (a new one per build)."""
    root = root or f"{common.tables_root(spark)}/events"
    events = events_frame(common.topic(spark, data_dir))
    path = f"{root}/build-{uuid.uuid4().hex}"
    events.write.mode("errorifexists").partitionBy("event_date").parquet(path)
    return path


def timed_from_table(spark: SparkSession, path: str, fields=("namespace",)) -> DataFrame:
    """Timed events from the table, with ``fields`` and ``event_time``: the
    input the window operators take."""
    table = spark.read.parquet(path)
    return table.where(F.col("event_time").isNotNull()).select(*fields, "event_time")

