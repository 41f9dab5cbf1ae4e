"""The namespace label dimension: namespace, label, description, type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LABELS_DDL = "namespace INT, label STRING, description STRING, type STRING"


def read_labels(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """Read a headed label CSV.  The declared schema is the default; with
    ``infer_schema`` Spark infers the types from the file instead."""
    reader = spark.read.options(header=True, multiLine=True, escape='"')
    if infer_schema:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(LABELS_DDL).csv(path)


def write_labels_csv(labels: DataFrame, path: str) -> None:
    """Write the dimension as one headed CSV file; fields are quoted where
    needed and a null description is an empty field."""
    (
        labels.select("namespace", "label", "description", "type")
        .coalesce(1)
        .write.mode("errorifexists")
        .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def labels_csv_roundtrip(spark: SparkSession, labels: DataFrame, path: str) -> DataFrame:
    """Write ``labels`` as CSV at ``path`` and read it back with inferred types."""
    write_labels_csv(labels, path)
    return read_labels(spark, path, infer_schema=True)
