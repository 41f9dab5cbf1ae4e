"""Event-time window counts: namespaces in sliding windows, users in tumbling
windows, and the anomaly flag on fast editors.

The same functions run on batch and streaming DataFrames.  For a stream,
pass ``watermark`` so Spark can close windows and drop late rows; the count
is a partial/final hash aggregate around one shuffle either way, which also
absorbs hot keys such as the main namespace or a busy bot account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.labels import is_bot

WINDOW_SIZE = "1 minute"
WINDOW_SLIDE = "30 seconds"
# More edits than this in one user-minute is flagged as an anomaly.
ANOMALY_THRESHOLD = 5


def _watermarked(events: DataFrame, watermark: str | None) -> DataFrame:
    return events.withWatermark("event_time", watermark) if watermark else events


def flatten_window(df: DataFrame, column: str = "window") -> DataFrame:
    """Replace a ``window`` struct by flat ``window_start`` and ``window_end``."""
    others = [c for c in df.columns if c != column]
    return df.select(
        F.col(f"{column}.start").alias("window_start"),
        F.col(f"{column}.end").alias("window_end"),
        *others,
    )


def windowed(
    events: DataFrame,
    keys: list[str],
    aggs: list[Column],
    size: str,
    slide: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Aggregate ``events`` per event-time window and ``keys``.

    Windows are epoch-aligned and half-open, ``[start, end)``; with ``slide``
    shorter than ``size`` every event falls in ``size / slide`` windows."""
    win = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    grouped = _watermarked(events, watermark).groupBy(win.alias("window"), *keys)
    return flatten_window(grouped.agg(*aggs))


def namespace_counts(
    events: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    watermark: str | None = None,
    key: str = "namespace",
) -> DataFrame:
    """``change_count`` per sliding window and namespace, all event types and
    bots included.  Columns: window_start, window_end, namespace, change_count."""
    return windowed(
        events, [key], [F.count(F.lit(1)).alias("change_count")], size, slide, watermark
    ).select("window_start", "window_end", key, "change_count")


def user_counts(
    events: DataFrame, size: str = WINDOW_SIZE, watermark: str | None = None
) -> DataFrame:
    """``user_edit_count`` per tumbling window and user (exact text, bots
    included).  Columns: user, window_start, window_end, user_edit_count."""
    return windowed(
        events, ["user"], [F.count(F.lit(1)).alias("user_edit_count")], size, None, watermark
    ).select("user", "window_start", "window_end", "user_edit_count")


def detect_anomalies(user_counts_df: DataFrame, threshold: int = ANOMALY_THRESHOLD) -> DataFrame:
    """User-minutes with strictly more than ``threshold`` edits, with the
    boolean ``anomaly`` flag (always true on the kept rows)."""
    count = F.col("user_edit_count")
    return user_counts_df.where(count > threshold).withColumn(
        "anomaly", count > F.lit(threshold)
    )


def flagged_only(anomalies: DataFrame) -> DataFrame:
    """Rows whose ``anomaly`` flag is true; false and null go."""
    return anomalies.where(F.col("anomaly").eqNullSafe(True))


def user_window_profile(
    events: DataFrame, size: str = WINDOW_SIZE, watermark: str | None = None
) -> DataFrame:
    """Per tumbling window and user: ``user_edit_count`` and ``bot_events``
    (events whose ``bot`` is exactly 'true').  Needs ``user`` and ``bot``."""
    return windowed(
        events,
        ["user"],
        [
            F.count(F.lit(1)).alias("user_edit_count"),
            F.count_if(is_bot(F.col("bot"))).alias("bot_events"),
        ],
        size,
        None,
        watermark,
    )


def namespace_bot_split(
    events: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Per sliding window and namespace: ``bot_count`` (bot exactly 'true')
    and ``human_count`` (the rest, null bot included)."""
    bot = is_bot(F.col("bot"))
    return windowed(
        events,
        ["namespace"],
        [F.count_if(bot).alias("bot_count"), F.count_if(~bot).alias("human_count")],
        size,
        slide,
    ).select("window_start", "window_end", "namespace", "bot_count", "human_count")


def minute_aligned(window_start: Column) -> Column:
    """True for windows that start on a whole minute."""
    return F.pmod(F.unix_micros(window_start), F.lit(60_000_000)) == 0
