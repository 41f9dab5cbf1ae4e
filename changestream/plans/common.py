"""Inputs shared by the jobs: the topic's events, window counts and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.events import timed_events
from ..operators.windows import detect_anomalies, namespace_counts, user_counts
from ..session import work_dir
from ..sources.tables import NAMESPACE_LABELS, TOPIC_HISTORY, TOPIC_RECORDS, read_table


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's records."""
    return read_table(spark, data_dir, TOPIC_RECORDS)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of the long-retention topic."""
    return read_table(spark, data_dir, TOPIC_HISTORY)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, NAMESPACE_LABELS)


def events(spark: SparkSession, data_dir: str, fields=("namespace",)) -> DataFrame:
    """Timed events of the topic with ``fields`` and ``event_time``."""
    return timed_events(topic(spark, data_dir), fields)


def counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-window namespace counts of the whole topic."""
    return namespace_counts(events(spark, data_dir, ("namespace",)))


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling-window user counts of the whole topic."""
    return user_counts(events(spark, data_dir, ("user",)))


def anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect_anomalies(users(spark, data_dir))


def tables_root(spark: SparkSession) -> str:
    """Where streams and reports keep their tables."""
    return f"{work_dir(spark)}/tables"


def backfill_root(spark: SparkSession) -> str:
    """Where counts and anomalies computed as a batch are kept."""
    return f"{work_dir(spark)}/backfill"
