"""Parquet table access by name inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_RECORDS = "topic_records"
TOPIC_HISTORY = "topic_history"
FEED_LINES = "feed_lines"
ARCHIVE_CELLS = "archive_cells"
NAMESPACE_LABELS = "namespace_labels"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder by name."""
    return spark.read.parquet(table_path(data_dir, name))
