"""Stream jobs run over a folder of topic files until the files are used up
(``availableNow``), returning the tables they keep.  On a live topic the
same jobs run with a Kafka source and a processing-time trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.events import timed_events
from ..operators.windows import namespace_counts, user_counts
from ..sources import warehouse
from ..sources.feed import TOPIC
from ..sources.tables import TOPIC_RECORDS
from ..streaming import dashboard, jobs
from ..streaming.source import read_topic_stream
from . import common

ONCE = {"availableNow": True}


def topic_files(data_dir: str, max_files_per_trigger: int | None = None) -> dict:
    """Stream-source options for the topic table of a data folder."""
    # as a pattern, the name matches one file as well as a folder of files
    source = {"path": f"{data_dir.rstrip('/')}/{{{TOPIC_RECORDS}.parquet}}"}
    if max_files_per_trigger:
        source["max_files_per_trigger"] = max_files_per_trigger
    return source


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_stream(spark, **topic_files(data_dir))


def stream_namespace_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the sliding-window namespace counts and
    return the counts table the stream appended."""
    layout = jobs.StreamLayout.fresh(spark)
    events = jobs.parsed_events(_records(spark, data_dir))
    jobs.await_all([jobs.start_namespace_counts(events, layout, ONCE, echo=True)])
    return jobs.read_batches(spark, layout.table("windowed_counts"))


def stream_user_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the user-minute anomaly detector beside the
    namespace counts, and return the anomalies table."""
    layout = jobs.StreamLayout.fresh(spark)
    jobs.await_all(jobs.start_pipeline(_records(spark, data_dir), layout, ONCE, echo=True))
    return jobs.read_batches(spark, layout.table("anomalies"))


def change_stream_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both count streams on one parsed topic stream until the topic
    files are used up; returns the rows each table received."""
    layout = jobs.StreamLayout.fresh(spark)
    jobs.await_all(jobs.start_pipeline(_records(spark, data_dir), layout, ONCE, echo=False))
    return _table_sizes(spark, layout, ["windowed_counts", "anomalies"])


def _table_sizes(spark: SparkSession, layout: jobs.StreamLayout, names: list[str]) -> DataFrame:
    parts = [
        jobs.read_batches(spark, layout.table(n)).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("table"), "rows"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_counts_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the count streams, stop them, and start them again from their
    checkpoints; the second run resumes where the first stopped, so the
    tables neither lose nor repeat windows.  Returns the counts table."""
    layout = jobs.StreamLayout.fresh(spark)
    for _ in range(2):
        jobs.await_all(jobs.start_pipeline(_records(spark, data_dir), layout, ONCE, echo=False))
    return jobs.read_batches(spark, layout.table("windowed_counts"))


def stream_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both count streams, declare the external tables over their output and
    report what each table holds."""
    layout = jobs.StreamLayout.fresh(spark)
    jobs.await_all(jobs.start_pipeline(_records(spark, data_dir), layout, ONCE, echo=False))
    # each layout has a database of its own, so existing tables are not touched
    database = f"wiki_streams_{layout.root.rsplit('/', 1)[1]}"
    warehouse.declare_tables(
        spark, database, f"{layout.root}/{database}.db",
        layout.table(warehouse.COUNTS_TABLE), layout.table(warehouse.ANOMALIES_TABLE),
    )
    return warehouse.describe_tables(spark, database)


def stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed the keyed archive from the topic as a stream and return it."""
    layout = jobs.StreamLayout.fresh(spark)
    jobs.await_all([jobs.start_archive(_records(spark, data_dir), layout, ONCE)])
    return jobs.read_archive(spark, layout.table("archive"))


def stream_unique_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the topic with each change once and return the new topic's values."""
    layout = jobs.StreamLayout.fresh(spark)
    jobs.await_all([jobs.start_unique_changes(_records(spark, data_dir), layout, TOPIC, trigger=ONCE)])
    return jobs.read_batches(spark, layout.table("unique_changes")).select(F.col("value").cast("string").alias("value"))


def stream_flagged_user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log actions that users take in and after the minutes for which they
    are flagged, and return their table."""
    layout = jobs.StreamLayout.fresh(spark)
    jobs.await_all([jobs.start_flagged_user_actions(_records(spark, data_dir), layout, ONCE)])
    return jobs.read_batches(spark, layout.table("flagged_user_actions"))


def stream_enriched_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream labelled, ranked namespace activity, one write per closed window."""
    layout = jobs.StreamLayout.fresh(spark)
    events = jobs.parsed_events(_records(spark, data_dir))
    labels = common.labels(spark, data_dir)
    jobs.await_all([jobs.start_enriched_activity(events, labels, layout, ONCE)])
    return jobs.read_batches(spark, layout.table("enriched_activity"))


def _dashboard(spark: SparkSession, data_dir: str) -> jobs.StreamLayout:
    layout = jobs.StreamLayout.fresh(spark)
    queries = [
        jobs.start_namespace_counts(jobs.parsed_events(_records(spark, data_dir)), layout, ONCE),
        jobs.start_archive(_records(spark, data_dir), layout, ONCE),
    ]
    dashboard.keep_dashboard(spark, layout, common.labels(spark, data_dir), queries)
    return layout


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the counts and the archive from the topic and, beside them, refresh
    the dashboard tables every 8 seconds; returns the headline totals."""
    return dashboard.dashboard_table(spark, _dashboard(spark, data_dir), "overview_stats").read()


def stream_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the dashboard tables from the streams over the whole topic and return
    them as one.  What differs from the tables computed in one go from all
    counts and the archive is written to the table ``differences``."""
    layout = _dashboard(spark, data_dir)
    kept = dashboard.as_items(dashboard.read_dashboard(spark, layout))
    computed = dashboard.as_items(dashboard.batch_tables(
        jobs.read_batches(spark, layout.table(warehouse.COUNTS_TABLE)),
        jobs.read_archive(spark, layout.table("archive")),
        common.labels(spark, data_dir),
    ))
    dashboard.dashboard_table(spark, layout, "differences").write(dashboard.differences(kept, computed))
    return kept


def compacted_archive(spark: SparkSession, layout: jobs.StreamLayout) -> DataFrame:
    """Fold the batches of a stream archive into one version and return the
    archive, which must read as before."""
    path = layout.table("archive")
    before = jobs.read_archive(spark, path)
    jobs.compact_archive(spark, layout)
    after = jobs.read_archive(spark, path)
    if not warehouse.same_rows(before, after):
        raise RuntimeError(f"{path} reads differently after compaction")
    return after


def late_drops(spark: SparkSession, layout: jobs.StreamLayout, batch_records: DataFrame) -> DataFrame:
    """Per branch of the count streams, the event-window pairs that the 1-minute
    watermark dropped as late: over every window the streams closed, the batch count
    minus the streamed count.  ``batch_records`` is the same topic read as a batch."""
    ev = timed_events(batch_records, ("namespace", "user"))
    closed_before = ev.agg(F.max("event_time") - F.expr("INTERVAL 1 MINUTE")).first()[0]
    streamed_counts = jobs.read_batches(spark, layout.table("windowed_counts"))
    streamed_users = jobs.read_batches(spark, layout.table("user_counts"))
    ns = jobs.closed_window_drops(
        spark, namespace_counts(ev), streamed_counts, ["namespace"], "change_count", closed_before
    ).select(F.lit("namespace_counts").alias("branch"), "dropped")
    us = jobs.closed_window_drops(
        spark, user_counts(ev), streamed_users, ["user"], "user_edit_count", closed_before
    ).select(F.lit("user_counts").alias("branch"), "dropped")
    return ns.unionByName(us)
