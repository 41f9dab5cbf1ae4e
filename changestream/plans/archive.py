"""Archive jobs: building the keyed archive from the topic, its cell
exports, upserts, scans, and the dashboard's recent-events views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import is_bot
from ..functions.text import utc_time_of_day
from ..operators import archive as ar
from ..operators.events import parse_events
from ..operators.joins import with_display_label
from ..session import fresh_path
from ..sources.tables import ARCHIVE_CELLS, read_table
from ..sources.warehouse import VersionedTable
from . import common

RECENT_ROWS = 50
SCAN_ROWS = 100
FEED_ROWS = 20


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return ar.archive_from_records(common.topic(spark, data_dir))


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVE_CELLS)


def archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every strict-JSON-object record with defaults applied and its row key,
    before any upsert."""
    return ar.archive_rows(common.topic(spark, data_dir)).drop("write_ms")


def event_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive built from the topic, as seven ``event:<field>`` cells per row."""
    return ar.to_cells(_archive(spark, data_dir))


def event_cells_base64(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive cells encoded as one-line base64 for bulk export."""
    return ar.cells_base64(ar.to_cells(_archive(spark, data_dir)))


def cells_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event row per row key of the cell export, newest cell version of
    each field winning; the field is read from the column name."""
    return ar.from_cells(_cells(spark, data_dir), exact=False)


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole archive export as rows, in row-key order."""
    return ar.from_cells(_cells(spark, data_dir)).orderBy("row_key")


def archive_scan_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hundred archive rows in row-key order."""
    return ar.scan_first(ar.from_cells(_cells(spark, data_dir)), SCAN_ROWS)


def archive_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the cell export to the newest version of every cell, written
    as a new version of the compacted table (replacing the previous version
    atomically for readers), and return that version."""
    table = VersionedTable(spark, f"{common.tables_root(spark)}/archive_compacted")
    table.write(ar.compact_cells(_cells(spark, data_dir)))
    return table.read()


def archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's events into the exported archive: per row key the
    side written later wins (the topic on a tie).  The merged archive is
    written as a new table version and returned."""
    old = ar.from_cells(_cells(spark, data_dir), with_version=True).withColumnRenamed(
        "version", "write_ms"
    )
    new = ar.latest_rows(ar.archive_rows(common.topic(spark, data_dir)))
    table = VersionedTable(spark, f"{common.tables_root(spark)}/archive_merged")
    table.write(ar.merge_archive(old, new))
    return table.read()


def archive_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic's events that the archive lacks, wholly or in part, and
    write the missing cells beside it; returns the repaired rows.

    A reader takes both folders of cells together, in which nothing is then
    left to repair."""
    new = ar.latest_rows(ar.archive_rows(common.topic(spark, data_dir)))
    base = fresh_path(spark, "archive_repair")
    ar.missing_events(_cells(spark, data_dir), new).write.parquet(f"{base}/rows")
    repaired = spark.read.parquet(f"{base}/rows")
    ar.repair_cells(repaired).write.parquet(f"{base}/cells")
    return repaired.drop("absent", "write_ms")


def archive_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as JSON lines of base64 cells and restore the table of
    events from those files alone."""
    base = fresh_path(spark, "archive_import")
    ar.export_lines(_cells(spark, data_dir)).write.text(f"{base}/export")
    ar.import_lines(spark.read.text(f"{base}/export")).write.parquet(f"{base}/archive")
    return spark.read.parquet(f"{base}/archive")


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty most recent archived events."""
    return ar.newest_from_records(common.topic(spark, data_dir), RECENT_ROWS)


def recent_events_scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first fifty archive rows by key, sorted newest first."""
    return ar.recent_events_scanned(_archive(spark, data_dir), RECENT_ROWS)


def recent_events_by_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty newest archived events of each namespace, ranked."""
    return ar.recent_by_namespace(_archive(spark, data_dir), RECENT_ROWS)


def feed_projection(rows: DataFrame, labels: DataFrame, carry=()) -> DataFrame:
    """Display rows: time of day (UTC), title, user, namespace label, type and
    a 'Bot' or 'Human' badge, plus the ``carry`` columns."""
    labelled = with_display_label(rows, labels, out="namespace_label")
    return labelled.select(
        "row_key",
        utc_time_of_day(F.col("timestamp")).alias("time"),
        "title",
        "user",
        "namespace_label",
        "type",
        F.when(is_bot(F.col("bot")), F.lit("Bot")).otherwise(F.lit("Human")).alias("kind"),
        *carry,
    )


def feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display projection of every archived event."""
    return feed_projection(_archive(spark, data_dir), common.labels(spark, data_dir))


def live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty newest archived events as display rows, newest first."""
    newest = ar.newest_from_records(common.topic(spark, data_dir), FEED_ROWS)
    newest = newest.withColumn("_ts", ar.numeric_timestamp(newest))
    rows = feed_projection(newest, common.labels(spark, data_dir), carry=("_ts",))
    return rows.orderBy(F.col("_ts").desc_nulls_last(), F.col("row_key")).drop("_ts")


def bot_split(archive_rows: DataFrame, sample: int | None = None) -> DataFrame:
    """One row: ``total_events``, ``bot_edits`` (bot exactly 'true') and
    ``human_edits`` (the rest).  With ``sample`` only the first ``sample``
    rows by key count, as a capped dashboard scan does."""
    rows = ar.scan_first(archive_rows, sample) if sample else archive_rows
    return split_totals(rows.agg(F.count(F.lit(1)).alias("events"), F.count_if(is_bot(F.col("bot"))).alias("bots")))


def split_totals(counts: DataFrame) -> DataFrame:
    """The split of all events from parts of them (``events``, ``bots``)."""
    totals = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (("events", "total_events"), ("bots", "bot_edits"))])
    return totals.withColumn("human_edits", F.col("total_events") - F.col("bot_edits"))


def with_total(total_edits: DataFrame, split: DataFrame) -> DataFrame:
    """One row: ``total_edits`` beside the archive's bot split.  Both sides are
    single-row aggregates."""
    return total_edits.crossJoin(split).select("total_edits", "total_events", "bot_edits", "human_edits")


def overview(total_edits: DataFrame, archive_rows: DataFrame, sample: int | None = None) -> DataFrame:
    """One row: ``total_edits`` beside the archive's bot split (zeros on
    empty input)."""
    return with_total(total_edits, bot_split(archive_rows, sample))


def _twice_timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    # every timed event lies in two sliding windows, so the summed window
    # counts are twice the events with a timestamp; count them directly
    stamps = parse_events(common.topic(spark, data_dir), ("timestamp",), keep=())
    return stamps.agg((F.count("timestamp") * 2).alias("total_edits"))


def overview_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals: summed window counts, archived events, bots, humans."""
    return overview(_twice_timed_events(spark, data_dir), _archive(spark, data_dir))


def overview_stats_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals with the event and bot counts taken over only the
    first hundred archive rows by key, as a capped dashboard scan does."""
    return overview(_twice_timed_events(spark, data_dir), _archive(spark, data_dir), sample=SCAN_ROWS)

