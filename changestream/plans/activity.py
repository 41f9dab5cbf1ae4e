"""Activity jobs: window counts per namespace and user, totals, rankings,
anomalies and the edit-rate series, computed from the whole topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..operators import pages, reports
from ..operators.sessions import edit_sessions
from ..operators.events import event_objects, parse_events
from ..operators.joins import label_counts, with_display_label
from ..operators.windows import (
    ANOMALY_THRESHOLD,
    namespace_bot_split,
    user_window_profile,
    windowed,
)
from . import common
from .tables import write_counts


def namespace_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events per namespace in every sliding one-minute window
    (30-second slide); each timed event lies in two windows."""
    return common.counts(spark, data_dir)


def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events per user in every tumbling one-minute window."""
    return common.users(spark, data_dir)


def anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-minutes with more than five changes, flagged as anomalies."""
    return common.anomalies(spark, data_dir)


def namespace_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per namespace, the sum of its sliding-window counts (twice its events)."""
    return reports.namespace_totals(common.counts(spark, data_dir))


def namespace_totals_non_overlapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per namespace, the sum over minute-aligned windows only (its events)."""
    return reports.namespace_totals(common.counts(spark, data_dir), non_overlapping=True)


def total_edits_non_overlapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline edit total counting each timed event once."""
    return reports.total_edits(common.counts(spark, data_dir), non_overlapping=True)


def top_namespaces_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten namespaces with the most changes over all sliding windows,
    with display labels ('NS:<n>' where the dimension has none)."""
    top = reports.top_namespaces(reports.namespace_totals(common.counts(spark, data_dir)), 10)
    labelled = with_display_label(top, common.labels(spark, data_dir))
    return labelled.select("namespace", "label", "total_edits").orderBy(
        F.col("total_edits").desc(), F.col("namespace").asc_nulls_first()
    )


def latest_namespace_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each namespace's count in the latest window in which it had a change."""
    return reports.latest_counts(common.counts(spark, data_dir))


def top_current_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight namespaces with the highest count in their own latest window."""
    top = reports.top_current(reports.latest_counts(common.counts(spark, data_dir)), 8)
    labelled = with_display_label(top, common.labels(spark, data_dir))
    return labelled.select("namespace", "label", "change_count", "window_start").orderBy(
        F.col("change_count").desc(), F.col("namespace").asc_nulls_first()
    )


def edit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit-rate series with idle namespaces carried forward."""
    # the series reads the counts three times, the topic only once
    counts = spark.read.parquet(write_counts(spark, data_dir))
    return reports.edit_rate(counts, carry_forward=True)


def edit_rate_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit-rate series without carry-forward: each window's total."""
    return reports.edit_rate(common.counts(spark, data_dir), carry_forward=False)


def rate_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last twenty points of the carried-forward series, oldest first."""
    return reports.rate_tail(edit_rate(spark, data_dir), 20)


def anomaly_summary_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flagged user: peak rate, flagged windows, first and last flag."""
    return reports.anomaly_summary(common.anomalies(spark, data_dir))


def recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most recent flagged user-minutes, newest first."""
    return reports.recent_anomalies(common.anomalies(spark, data_dir), 20)


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label for every namespace seen in the events."""
    seen = (
        parse_events(common.topic(spark, data_dir), ("namespace",), keep=())
        .where(F.col("namespace").isNotNull())
        .distinct()
    )
    return with_display_label(seen, common.labels(spark, data_dir)).select("namespace", "label")


def namespace_type_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-window counts rolled up by the namespace kind of the label
    dimension (null kind for unlabelled namespaces).

    Events are first counted per window and namespace, so the label lookup
    and the roll-up work on counts rather than on events."""
    labelled = label_counts(common.counts(spark, data_dir), common.labels(spark, data_dir))
    return labelled.groupBy("window_start", "window_end", "namespace_type").agg(
        F.sum("change_count").cast("bigint").alias("change_count")
    )


def anomalous_user_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each flagged user-minute, its events per namespace.

    Counting per (user, minute, namespace) first shrinks the data before the
    per-user-minute total is taken over the small result."""
    ev = common.events(spark, data_dir, ("user", "namespace"))
    per_ns = windowed(ev, ["user", "namespace"], [F.count(F.lit(1)).alias("events")], "1 minute")
    total = F.sum("events").over(Window.partitionBy("user", "window_start"))
    return (
        per_ns.withColumn("_total", total)
        .where(F.col("_total") > ANOMALY_THRESHOLD)
        .select("user", "window_start", "namespace", "events")
    )


def bot_share_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot and human change counts per namespace and sliding window."""
    return namespace_bot_split(common.events(spark, data_dir, ("namespace", "bot")))


def human_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged user-minutes without any bot-marked edit."""
    prof = user_window_profile(common.events(spark, data_dir, ("user", "bot")))
    return prof.where(
        (F.col("user_edit_count") > ANOMALY_THRESHOLD) & (F.col("bot_events") == 0)
    ).select("user", "window_start", "window_end", "user_edit_count")


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: events, active minutes, peak per minute, flagged minutes and
    bot-marked events.  One pass over the events, then a small second
    aggregate over the user-minutes."""
    prof = user_window_profile(common.events(spark, data_dir, ("user", "bot")))
    return prof.groupBy("user").agg(
        F.sum("user_edit_count").cast("bigint").alias("events"),
        F.count(F.lit(1)).alias("active_minutes"),
        F.max("user_edit_count").alias("peak_per_minute"),
        F.count_if(F.col("user_edit_count") > ANOMALY_THRESHOLD).alias("flagged_minutes"),
        F.sum("bot_events").cast("bigint").alias("bot_events"),
    )


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most changed pages of every hour, with their editors and their
    changes in the hour before."""
    return pages.trending_pages(common.topic(spark, data_dir))


def user_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, runs of edits with gaps under a minute, with their peak rate."""
    return edit_sessions(common.events(spark, data_dir, ("user",)))


def activity_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes and editors by wiki, namespace and event type, with all subtotals and
    the grand total."""
    return reports.activity_subtotals(event_objects(common.topic(spark, data_dir), ("wiki", "namespace", "type", "user", "bot")))
