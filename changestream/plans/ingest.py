"""Ingest jobs: decoding captured feeds, publishing to the topic, parsing
and quarantining topic records, lateness and unit checks, label files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import EVENT_FIELDS
from ..operators import quality
from ..operators.events import parse_events as parse_records
from ..operators.events import with_bot_flag, with_event_time
from ..operators.feed import decode_feed
from ..session import fresh_path
from ..sources.feed import TOPIC, publish
from ..sources.labels import labels_csv_roundtrip
from ..sources.tables import FEED_LINES, read_table
from . import common


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record as the seven typed fields, ``is_bot`` and
    ``event_time``; fields are null when the value is not a JSON object."""
    events = with_event_time(with_bot_flag(parse_records(common.topic(spark, data_dir))))
    return events.select("partition", "offset", *EVENT_FIELDS[:5], "is_bot", "namespace", "timestamp", "event_time")


def malformed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic: records that are not strict JSON objects go to a
    quarantine table, with the reason, the others unchanged to a table beside
    it.  Returns the quarantine."""
    good, rejects = quality.split_malformed(common.topic(spark, data_dir))
    base = fresh_path(spark, "checked_topic")
    good.write.mode("errorifexists").parquet(f"{base}/records")
    rejects.write.mode("errorifexists").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def decode_feed_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``data:`` line of the captured feed, marked valid or not."""
    return decode_feed(read_table(spark, data_dir, FEED_LINES), validate=False)


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the captured feed and publish each valid payload to the topic
    as an unkeyed message; invalid payloads go to a rejects folder.  Returns
    the published messages with their line numbers."""
    decoded = decode_feed(read_table(spark, data_dir, FEED_LINES), validate=False)
    base = fresh_path(spark, "feed_to_topic")
    decoded.where(~F.col("valid")).write.mode("errorifexists").parquet(f"{base}/rejects")
    good = decoded.where(F.col("valid")).select("line_no", "payload")
    publish(good, TOPIC, path=f"{base}/topic", carry=("line_no",))
    return spark.read.parquet(f"{base}/topic").select(
        "line_no", "key", F.decode(F.col("value"), "UTF-8").alias("payload")
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that reached the topic more than a minute after their event."""
    return quality.late_arrivals(common.topic(spark, data_dir))


def timestamp_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per timestamp unit, with the least and greatest timestamp."""
    return quality.timestamp_unit_audit(common.topic(spark, data_dir))


def topic_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, rejects, repeats, untimed and late events of the topic, per
    partition and hour of ingest."""
    return quality.topic_health(common.topic(spark, data_dir))


def labels_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the label dimension as a headed CSV file and read it back with
    inferred types."""
    return labels_csv_roundtrip(spark, common.labels(spark, data_dir), fresh_path(spark, "labels_csv"))
