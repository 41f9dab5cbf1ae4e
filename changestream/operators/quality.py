"""Data-quality jobs over topic records: quarantine of bad payloads, late
arrivals and the timestamp-unit audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json import is_strict_object, lenient_fields, strict_kind
from ..functions.text import epoch_ms_to_timestamp
from .events import event_objects, payload_text

# A record that reaches the topic more than this long after its event time is
# late for a one-minute watermark.
LATE_AFTER_MS = 60_000


def split_malformed(records: DataFrame, keep=("partition", "offset")) -> tuple[DataFrame, DataFrame]:
    """Split records into (good, rejects).

    Good records are those whose value is a strict JSON object; they pass on
    unchanged.  Rejects carry ``keep``, the ``value`` text and a ``reason``:
    'not_json' when the value does not parse, 'not_object' when it parses to
    something other than an object.  A ``_kind`` column already holding
    ``strict_kind`` of the value is reused."""
    tagged = records
    if "_kind" not in records.columns:
        tagged = records.withColumn("_kind", strict_kind(payload_text(records)))
    good = tagged.where(F.col("_kind") == "object").drop("_kind")
    rejects = tagged.where(F.col("_kind") != "object").select(
        *keep, payload_text(tagged).alias("value"), F.col("_kind").alias("reason")
    )
    return good, rejects


def _lateness(ingest_time: Column, event_ms: Column) -> Column:
    """Milliseconds from event to ingest; null where a bigint can't hold them."""
    return F.try_subtract(F.unix_millis(ingest_time), event_ms)


def _is_late(ingest_time: Column, event_ms: Column, late_after_ms: int) -> Column:
    lateness = _lateness(ingest_time, event_ms)
    return (lateness > late_after_ms) | (lateness.isNull() & (event_ms < 0))


def late_arrivals(records: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Records that reached the topic more than ``late_after_ms`` after their
    event's timestamp, with the delay in milliseconds.

    ``event_time`` is null for a timestamp beyond what a date can hold, and
    ``lateness_ms`` where the delay exceeds a bigint."""
    parsed = records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("ingest_time"),
        lenient_fields(payload_text(records), ("id", "timestamp")).alias("_e"),
    )
    event_ms = F.col("_e.timestamp")
    return parsed.where(_is_late(F.col("ingest_time"), event_ms, late_after_ms)).select(
        "partition",
        "offset",
        F.col("_e.id").alias("id"),
        epoch_ms_to_timestamp(event_ms).alias("event_time"),
        "ingest_time",
        _lateness(F.col("ingest_time"), event_ms).alias("lateness_ms"),
    )


def timestamp_unit(ts) -> "F.Column":
    """Likely unit of an epoch number: 'milliseconds' (10^11 to 10^14),
    'seconds' (10^8 to 10^11), 'missing' or 'other'."""
    return (
        F.when(ts.isNull(), F.lit("missing"))
        .when((ts >= F.lit(10**11)) & (ts < F.lit(10**14)), F.lit("milliseconds"))
        .when((ts >= F.lit(10**8)) & (ts < F.lit(10**11)), F.lit("seconds"))
        .otherwise(F.lit("other"))
    )


def timestamp_unit_audit(records: DataFrame) -> DataFrame:
    """Per unit: how many events use it and their least and greatest
    timestamp, so the unit can be confirmed before timestamps are read as
    milliseconds."""
    events = event_objects(records, ("timestamp",))
    return events.groupBy(timestamp_unit(F.col("timestamp")).alias("unit")).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )


def topic_health(records: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Per partition and ingest hour: records, those whose value is not a strict
    JSON object (``rejected``), and of the others those whose id an earlier
    record has (``repeated``), those without an integer timestamp (``untimed``)
    and those that came more than ``late_after_ms`` after their event (``late``).

    Records are counted per id and hour first, so an id that very many records
    share is a few rows when its first record is looked for."""
    text = payload_text(records)
    # made from a list of one so that the parser runs once for each record
    event = F.when(is_strict_object(text), lenient_fields(text, ("id", "timestamp")))
    parsed = records.select("partition", "offset", "timestamp", F.explode(F.array(event)).alias("e"))
    event_ms = F.col("e.timestamp")
    counts = parsed.groupBy(F.col("e.id").alias("id"), F.date_trunc("hour", "timestamp").alias("hour"), "partition").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("e").isNull()).alias("rejected"),
        F.count_if(F.col("e").isNotNull() & event_ms.isNull()).alias("untimed"),
        F.count_if(_is_late(F.col("timestamp"), event_ms, late_after_ms)).alias("late"),
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
    )
    is_first = F.col("first") == F.min("first").over(Window.partitionBy("id"))
    repeated = F.when(F.col("id").isNotNull(), F.col("records") - is_first.cast("int")).otherwise(0)
    return counts.withColumn("repeated", repeated).groupBy("hour", "partition").agg(
        *[F.sum(c).alias(c) for c in ("records", "rejected", "repeated", "untimed", "late")]
    )
