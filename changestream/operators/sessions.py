"""Runs of edits of one user, whatever minute boundaries they cross."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MS = 60_000
BLOCK_MS = 3_600_000


def edit_sessions(events: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """The sessions of each ``user`` (null is a user too): longest runs of events
    in which each comes less than ``gap_ms`` after the one before, with the most
    events in any span of ``gap_ms``.

    A busy user is handled hour by hour, so that no task holds a long history.
    Events near the end of an hour are also shown to the hour beside it, which
    then sees whether a run goes on; the pieces of a run are joined at the end,
    of which an hour has at most one for each ``gap_ms``."""
    moments = events.groupBy("user", F.unix_millis("event_time").alias("ms")).agg(F.count("*").alias("n"))

    def hour(ms):
        return ms - F.pmod(ms, F.lit(BLOCK_MS))

    ms = F.col("ms")
    seen_in = F.array_distinct(F.array(hour(ms), hour(ms - gap_ms), hour(ms + gap_ms)))
    placed = moments.withColumn("block", F.explode(seen_in)).withColumn("own", F.col("block") == hour(ms))

    block = Window.partitionBy("user", "block").orderBy("ms")
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.lag("ms").over(block)
    marked = placed.withColumn("opens", F.when(F.col("own") & (before.isNull() | (ms - before >= gap_ms)), ms))
    pieces = (
        marked.withColumn("start", F.last("opens", ignorenulls=True).over(so_far))
        .withColumn("ahead", F.sum("n").over(block.rangeBetween(0, gap_ms - 1)))
        .where("own")
        .groupBy("user", "block", "start")
        .agg(F.min("ms").alias("first"), F.max("ms").alias("last"), F.sum("n").alias("n"), F.max("ahead").alias("peak"))
    )
    # a piece without a start goes on from the hour before
    history = Window.partitionBy("user").orderBy("first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = pieces.withColumn("start", F.last("start", ignorenulls=True).over(history))
    return joined.groupBy("user", "start").agg(
        F.timestamp_millis(F.min("first")).alias("first_edit"),
        F.timestamp_millis(F.max("last")).alias("last_edit"),
        F.sum("n").alias("edits"),
        F.max("peak").alias("peak_edits_per_min"),
    ).drop("start")
