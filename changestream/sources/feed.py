"""Captured feed files and the event topic as a sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC = "wiki-changes"


def read_capture(spark: SparkSession, path: str) -> DataFrame:
    """Capture files as ``(line_no, value)``, one row per text line.

    ``line_no`` grows with the position in the capture (file by file); it is
    not contiguous across partitions."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value")
    )


def read_capture_stream(spark: SparkSession, path: str) -> DataFrame:
    """Capture files arriving in a folder, as a stream of ``value`` lines."""
    return spark.readStream.text(path)


def topic_messages(payloads: DataFrame, carry=()) -> DataFrame:
    """Unkeyed topic messages: null ``key`` and the payload's UTF-8 bytes as
    ``value``, plus the ``carry`` columns (for a file-backed topic)."""
    return payloads.select(
        *carry,
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("payload"), "UTF-8").alias("value"),
    )


def publish(
    payloads: DataFrame, topic: str, servers: str | None = None, path: str | None = None, carry=()
) -> None:
    """Write payloads to the event topic as unkeyed messages.

    With ``servers`` the messages go to a Kafka topic (the Kafka connector
    must be on the classpath); with ``path`` they are appended to a Parquet
    folder with the same ``key``/``value`` columns, which the topic readers
    also accept."""
    if servers:
        messages = topic_messages(payloads)
        (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .save()
        )
    elif path:
        messages = topic_messages(payloads, carry)
        messages.withColumn("topic", F.lit(topic)).write.mode("append").parquet(path)
    else:
        raise ValueError("give Kafka servers or a folder to publish to")
