"""Stream jobs: namespace counts and user anomalies (two queries over one
parsed topic stream), the keyed archive, labelled activity, and lateness checks.

Every sink is written from ``foreachBatch`` into a folder per micro-batch
(``batch_id=N``) with overwrite, so a batch retried after a failure replaces
its own output instead of adding to it; together with the query's
checkpoint this makes every table exactly-once.  Window counts run in append
mode: a window is written once, when the watermark passes its end, so each
batch holds complete windows only.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import archive as ar
from ..operators import reports
from ..functions.json import is_strict_object, strict_kind
from ..operators.events import parse_events, payload_text, timed_events, with_event_time
from ..operators.feed import decode_feed
from ..sources.feed import publish, topic_messages
from ..operators.joins import label_counts
from ..operators.windows import ANOMALY_THRESHOLD, WINDOW_SIZE, detect_anomalies, namespace_counts, user_counts
from ..session import fresh_path
from ..sources.warehouse import VersionedTable, is_missing_folder, same_rows
from .source import read_topic_stream

WATERMARK = "1 minute"
#: Equal messages that reach the topic within this time are always found to be repeats.
REPEATS_WITHIN = "1 MINUTE"
#: Every streaming query writes below a folder of its own, named by the id that
#: its checkpoint keeps, so a new checkpoint never overwrites older batches.
RUN_COLUMN, BATCH_COLUMN = "run", "batch_id"


@dataclass(frozen=True)
class StreamLayout:
    """Where the stream jobs keep their tables and checkpoints."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "streams") -> "StreamLayout":
        return cls(fresh_path(spark, name))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A table written batch by batch, without the columns of its folders."""
    return spark.read.parquet(path).drop(RUN_COLUMN, BATCH_COLUMN)


def _batch_path(batch: DataFrame, path: str, batch_id: int) -> str:
    run = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{path}/{RUN_COLUMN}={run}/{BATCH_COLUMN}={batch_id}"


def _refuse_second_run(batch: DataFrame, path: str, batch_id: int) -> None:
    """Fails a new query's first batch if another one has filled the table:
    windows counted again under a new checkpoint would stand there twice."""
    if batch_id:
        return
    spark = batch.sparkSession
    run = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    try:
        others = spark.read.parquet(path).where(F.col(RUN_COLUMN) != run)
    except AnalysisException as err:
        if is_missing_folder(err):
            return
        raise
    if not others.isEmpty():
        raise RuntimeError(f"{path} holds the windows of another query; resume its checkpoint or start a new table")


def _print_rows(df: DataFrame) -> None:
    """All rows on the console, a few at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _batch_writer(path: str, transform=None, echo: bool = False):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        _refuse_second_run(batch, path, batch_id)
        target = _batch_path(batch, path, batch_id)
        out.write.mode("overwrite").parquet(target)
        if echo:
            _print_rows(batch.sparkSession.read.parquet(target))

    return write


def _start(df: DataFrame, name: str, layout: StreamLayout, writer, trigger: dict | None) -> StreamingQuery:
    w = (
        df.writeStream.queryName(name)
        .outputMode("append")
        .option("checkpointLocation", layout.checkpoint(name))
        .foreachBatch(writer)
    )
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def parsed_events(records: DataFrame) -> DataFrame:
    """The timed events both count branches need: namespace, user, bot."""
    return timed_events(records, ("namespace", "user", "bot"))


def start_namespace_counts(
    events: DataFrame, layout: StreamLayout, trigger: dict | None = None, echo: bool = False
) -> StreamingQuery:
    """Sliding-window namespace counts appended to ``windowed_counts`` (flat
    window columns) as windows close; echoed to the console."""
    counts = namespace_counts(events, watermark=WATERMARK)
    writer = _batch_writer(layout.table("windowed_counts"), echo=echo)
    return _start(counts, "namespace_counts", layout, writer, trigger)


def start_user_anomalies(
    events: DataFrame, layout: StreamLayout, trigger: dict | None = None, echo: bool = False
) -> StreamingQuery:
    """Tumbling user-minute counts as their windows close: all of them are
    appended to ``user_counts`` and those above the threshold, flagged, to
    ``anomalies``, in the same micro-batch; the anomalies are echoed to the
    console."""
    counts = user_counts(events, watermark=WATERMARK)
    counts_path = layout.table("user_counts")
    anomalies_path = layout.table("anomalies")

    def write(batch: DataFrame, batch_id: int) -> None:
        _refuse_second_run(batch, counts_path, batch_id)
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(_batch_path(batch, counts_path, batch_id))
            flagged = detect_anomalies(batch).select(
                "user", "window_start", "window_end", "user_edit_count", "anomaly"
            )
            target = _batch_path(batch, anomalies_path, batch_id)
            flagged.write.mode("overwrite").parquet(target)
        finally:
            batch.unpersist()
        if echo:
            _print_rows(batch.sparkSession.read.parquet(target))

    return _start(counts, "user_anomalies", layout, write, trigger)


def start_pipeline(
    records: DataFrame, layout: StreamLayout, trigger: dict | None = None, echo: bool = True
) -> list[StreamingQuery]:
    """Start the namespace-count and user-anomaly queries over one parsed
    topic stream.  Each query keeps its own checkpoint and state."""
    events = parsed_events(records)
    return [
        start_namespace_counts(events, layout, trigger, echo),
        start_user_anomalies(events, layout, trigger, echo),
    ]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to finish (``availableNow`` runs end by
    themselves); a failed query raises its error."""
    for q in queries:
        q.awaitTermination()


def run_change_stream_processor(
    spark: SparkSession, source: dict, layout: StreamLayout, trigger: dict | None = None, echo: bool = True
) -> list[StreamingQuery]:
    """Start both count streams on the topic and wait until any stops."""
    queries = start_pipeline(read_topic_stream(spark, **source), layout, trigger, echo)
    spark.streams.awaitAnyTermination()
    return queries


# ---------------------------------------------------------------- archive


def archive_batch(batch: DataFrame) -> DataFrame:
    """A batch of topic records as archive rows with the ``reason`` why a record is
    rejected, null for good ones, and the text of rejected ones only (``rejected``): all
    that is written of a batch, without the payloads."""
    kind = F.nullif(strict_kind(payload_text(batch)), F.lit("object"))
    # a list of one keeps the optimizer from classifying each record twice
    tagged = batch.select("*", F.explode(F.array(kind)).alias("reason"))
    rejected = tagged.withColumn("rejected", F.when(F.col("reason").isNotNull(), payload_text(tagged)))
    return ar.archive_rows(rejected, keep=("partition", "offset", "reason", "rejected"), validated=True)


def finished_batches(spark: SparkSession, batches: DataFrame, checkpoint: str) -> dict[str, int]:
    """The last batch of every run that is not written again: all of earlier
    runs, and those of the present one that its checkpoint has committed."""
    last = dict(batches.groupBy(RUN_COLUMN).agg(F.max(BATCH_COLUMN)).collect())
    run = spark.read.json(f"{checkpoint}/metadata").first()["id"]
    try:
        # one file for each batch, named by its number
        committed = spark.read.text(f"{checkpoint}/commits").agg(F.max(F.col("_metadata.file_name").cast("int"))).first()[0]
    except AnalysisException as err:
        if not is_missing_folder(err):
            raise
        committed = None
    if run in last:
        last[run] = min(last[run], -1 if committed is None else committed)
    return last


def within(last: dict[str, int]) -> Column:
    """True for rows of the batches up to the last one of their run."""
    runs = F.lit(json.dumps(last))
    return F.coalesce(F.col(BATCH_COLUMN) <= F.from_json(runs, "map<string, bigint>")[F.col(RUN_COLUMN)], F.lit(False))


def _archive_inputs(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the compacted base (if any) and of every batch after it."""
    base = VersionedTable(spark, f"{path}_compacted")
    current = base.current()
    try:
        batches = spark.read.parquet(path)
    except AnalysisException as err:
        if current is None or not is_missing_folder(err):
            raise
        return base.read()
    if current is None:
        return batches.drop(RUN_COLUMN, BATCH_COLUMN)
    return base.read().unionByName(batches.where(~within(current.covered)).drop(RUN_COLUMN, BATCH_COLUMN))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive as one row per row key: across the compacted base and all
    later batches, the record with the latest (ingest time, partition,
    offset) wins."""
    return ar.latest_rows(_archive_inputs(spark, path)).select("row_key", *ar.EVENT_FIELDS)


def compact_archive(spark: SparkSession, layout: StreamLayout) -> str:
    """Fold the archive's batch folders into a new version of its compacted
    base: one row per key with its ordering columns, covering every batch that
    its stream has committed.  Readers switch to the new base in one step; batch
    folders are left in place (those covered by the base may be removed
    afterwards).  The old version stays if the new one does not read back as the
    rows that it replaces.  Returns the new version."""
    path = layout.table("archive")
    batches = spark.read.parquet(path)
    finished = finished_batches(spark, batches, layout.checkpoint("archive"))
    base = VersionedTable(spark, f"{path}_compacted")
    current = base.current()
    rows = batches.where(within(finished))
    if current is not None:
        rows = rows.where(~within(current.covered))
    rows = rows.drop(RUN_COLUMN, BATCH_COLUMN)
    if current is not None:
        rows = base.read().unionByName(rows)
    folded = ar.latest_rows(rows)
    return base.write(folded, covered=finished, check=lambda written: same_rows(folded, written))


def start_archive(
    records: DataFrame, layout: StreamLayout, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the ``archive`` table by row key and
    write rejected values to ``quarantine``.  A failed write fails the batch;
    a retried batch overwrites its own folder, and replayed records resolve
    to the same rows, so replays change nothing."""
    archive_path = layout.table("archive")
    quarantine_path = layout.table("quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        records = archive_batch(batch).persist()
        try:
            rejects = records.where("reason is not null").select("partition", "offset", F.col("rejected").alias("value"), "reason")
            rows = ar.latest_rows(records.where("reason is null"))
            rejects.write.mode("overwrite").parquet(_batch_path(batch, quarantine_path, batch_id))
            rows.write.mode("overwrite").parquet(_batch_path(batch, archive_path, batch_id))
        finally:
            records.unpersist()

    w = (
        records.writeStream.queryName("archive")
        .option("checkpointLocation", layout.checkpoint("archive"))
        .foreachBatch(write)
    )
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


# ------------------------------------------------------------ feed capture


def start_feed_publisher(
    lines: DataFrame, layout: StreamLayout, topic: str, servers: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decode a stream of captured feed lines and publish every valid
    payload to the topic as an unkeyed message; invalid payloads go to the
    ``feed_rejects`` table.  With ``servers`` the topic is a Kafka topic,
    otherwise the ``topic`` table of ``layout`` (batch folders of key and
    value, as the topic readers expect).  A new checkpoint adds to what earlier
    ones have published."""
    decoded = decode_feed(lines, validate=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(~F.col("valid")).select("payload").write.mode("overwrite").parquet(
                _batch_path(batch, layout.table("feed_rejects"), batch_id)
            )
            good = batch.where(F.col("valid")).select("payload")
            if servers:
                publish(good, topic, servers=servers)
            else:
                messages = topic_messages(good).withColumn("topic", F.lit(topic))
                messages.write.mode("overwrite").parquet(_batch_path(batch, layout.table("topic"), batch_id))
        finally:
            batch.unpersist()

    w = (
        decoded.writeStream.queryName("feed_publisher")
        .option("checkpointLocation", layout.checkpoint("feed_publisher"))
        .foreachBatch(write)
    )
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


# ------------------------------------------------------------ unique changes


def _recently_seen(spark: SparkSession, path: str, own: Column, first, last) -> DataFrame | None:
    """Digests of the changes seen between two times, without the batch's ``own``
    from an attempt that failed."""
    near = F.expr(f"INTERVAL {REPEATS_WITHIN}")
    try:
        seen = spark.read.parquet(path)
    except AnalysisException as err:
        if is_missing_folder(err):
            return None
        raise
    return seen.where(~own & (F.col("last") >= F.lit(first) - near) & (F.col("first") <= F.lit(last) + near)).select("digest")


def start_unique_changes(
    records: DataFrame, layout: StreamLayout, topic: str, servers: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Republish every change of the topic once, as an unkeyed message.

    Messages with exactly the same value are repeats of a change.  They are dropped
    if they came to the topic within a minute of each other, in any batch, or later
    in the same batch.  The digests of earlier batches are kept as a table,
    ``seen_changes``, of which a batch reads only the minutes around its own records;
    so nothing is held in memory, and no change is lost for being late.  Values that
    are no strict JSON objects are left out."""
    seen_path = layout.table("seen_changes")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        changes = batch.where(is_strict_object(payload_text(batch))).groupBy("value").agg(
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
        ).withColumn("digest", F.unhex(F.sha2("value", 256))).persist()
        try:
            first, last = changes.agg(F.min("first"), F.max("last")).first()
            own = (F.col(RUN_COLUMN) == run) & (F.col(BATCH_COLUMN) == batch_id)
            seen = _recently_seen(spark, seen_path, own, first, last)
            new = changes if seen is None else changes.join(seen, "digest", "left_anti")
            payloads = new.select(F.col("value").cast("string").alias("payload"))
            if servers:
                publish(payloads, topic, servers=servers)
            else:
                messages = topic_messages(payloads).withColumn("topic", F.lit(topic))
                messages.write.mode("overwrite").parquet(_batch_path(batch, layout.table("unique_changes"), batch_id))
            changes.select("digest", "first", "last").write.mode("overwrite").parquet(_batch_path(batch, seen_path, batch_id))
        finally:
            changes.unpersist()

    return _start(records, "unique_changes", layout, write, trigger)


# ------------------------------------------------------ actions of flagged users


def flagged_user_actions(events: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Log actions of flagged users, in the minute they are flagged for and the five
    after it: an interval join of two branches of one stream.

    ``events`` holds partition, offset, user, type, title and event_time.  A row comes
    out once the minute has closed and the action is there; what can no longer match is
    forgotten.  An action can follow several flagged minutes.

    Both sides are matched by user and minute, a flag standing for six minutes.  By user
    alone, one task would compare every flag of a very busy account with all its actions."""
    minute = lambda time: F.floor(F.unix_seconds(time) / 60)
    timed = events.withWatermark("event_time", watermark)
    counts = timed.groupBy(F.window("event_time", WINDOW_SIZE), F.col("user").alias("editor")).agg(F.count("*").alias("user_edit_count"))
    flagged = counts.where((F.col("user_edit_count") > ANOMALY_THRESHOLD) & F.col("editor").isNotNull()).select(
        "editor", F.col("window.start").alias("window_start"), F.window_time("window").alias("flagged_at"), "user_edit_count",
        F.explode(F.sequence(minute("window.start"), minute("window.start") + 5)).alias("minute"),
    )
    actions = timed.where("type = 'log'").select(
        "partition", "offset", "user", "title", F.col("event_time").alias("action_time"), minute("event_time").alias("action_minute")
    )
    # flagged_at is the last moment of the flagged minute
    follows = F.expr("action_time > flagged_at - INTERVAL 1 MINUTE AND action_time <= flagged_at + INTERVAL 5 MINUTES")
    same = (F.col("editor") == F.col("user")) & (F.col("minute") == F.col("action_minute"))
    return flagged.join(actions, same & follows).select(
        "user", "window_start", "user_edit_count", "partition", "offset", "action_time", "title"
    )


def start_flagged_user_actions(records: DataFrame, layout: StreamLayout, trigger: dict | None = None) -> StreamingQuery:
    """Append the log actions of flagged users to the table ``flagged_user_actions``."""
    events = with_event_time(parse_events(records, ("user", "type", "title", "timestamp"))).where("event_time is not null")
    writer = _batch_writer(layout.table("flagged_user_actions"))
    return _start(flagged_user_actions(events), "flagged_user_actions", layout, writer, trigger)


# ------------------------------------------------------- enriched activity


def start_enriched_activity(
    events: DataFrame, labels: DataFrame, layout: StreamLayout, trigger: dict | None = None
) -> StreamingQuery:
    """Labelled, ranked namespace counts appended per closed window.

    Ranking is not available on a stream, but append mode emits all
    namespaces of a window in the same batch, so ranking inside each batch
    ranks every window completely."""
    counts = namespace_counts(events, watermark=WATERMARK)

    def enrich(batch: DataFrame) -> DataFrame:
        ranked = reports.rank_activity(label_counts(batch, labels))
        return ranked.select(
            "window_start", "window_end", "namespace", "namespace_label", "description",
            "namespace_type", "change_count", "activity_rank",
        )

    writer = _batch_writer(layout.table("enriched_activity"), transform=enrich)
    return _start(counts, "enriched_activity", layout, writer, trigger)


# ----------------------------------------------------------- lateness


def closed_window_drops(spark: SparkSession, batch_counts: DataFrame, stream_counts: DataFrame,
                        keys: list[str], count: str, closed_before) -> DataFrame:
    """Events (per window) a stream dropped as late: over the windows the
    stream has closed, the batch count minus the streamed count."""
    closed = batch_counts.where(F.col("window_end") <= F.lit(closed_before))
    joined = closed.alias("b").join(
        stream_counts.alias("s"),
        [F.col(f"b.{k}").eqNullSafe(F.col(f"s.{k}")) for k in ["window_start", *keys]],
        "left",
    )
    return joined.agg(
        F.coalesce(F.sum(F.col(f"b.{count}") - F.coalesce(F.col(f"s.{count}"), F.lit(0))), F.lit(0))
        .cast("bigint")
        .alias("dropped")
    )
