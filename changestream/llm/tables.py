"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.warehouse import saved


def numbered(df: DataFrame, order: list[str], keep: list[str] | None = None) -> DataFrame:
    """``df``, or its columns ``keep``, with ``place``: 0, 1, 2, ... in ascending
    ``order``, nulls first.

    Tasks sort a range of rows each and count them; only one number for each
    task meets in one place."""
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranges = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    rows = saved(ranges.select(*(keep or df.columns), F.spark_partition_id().alias("_part"), row.alias("_row")), "numbered")
    before = F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = rows.groupBy("_part").agg(F.count("*").alias("n")).select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(sizes), "_part").withColumn("place", F.col("_before") + F.col("_row")).drop("_part", "_row", "_before")
