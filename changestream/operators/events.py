"""From topic records to typed change events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import EVENT_FIELDS, lenient_fields, lenient_is_object
from ..functions.labels import is_bot
from ..functions.text import epoch_ms_to_timestamp


def payload_text(records: DataFrame) -> "F.Column":
    """The record value (UTF-8 bytes) as text."""
    return F.col("value").cast("string")


def parse_events(
    records: DataFrame, fields=EVENT_FIELDS, keep=("partition", "offset")
) -> DataFrame:
    """Parse each topic record into typed change-event fields.

    Applies the lenient policy of ``functions.json``: one row per record,
    with null fields when the value is not a JSON object.  ``fields`` picks
    the event fields to parse and ``keep`` the record columns to carry."""
    # One row is made from a list of one, so that the optimizer cannot move a
    # later filter on a field below the parser, which would then run twice.
    parsed = records.select(
        *keep, F.explode(F.array(lenient_fields(payload_text(records), fields))).alias("_e")
    )
    return parsed.select(*keep, *[F.col("_e")[f].alias(f) for f in fields])


def with_event_time(events: DataFrame, unit: str = "ms") -> DataFrame:
    """Add ``event_time`` from the epoch ``timestamp`` field.

    Feeds send milliseconds; ``unit='s'`` reads seconds instead."""
    ts = F.col("timestamp")
    if unit == "s":
        ts = ts * F.lit(1000)
    elif unit != "ms":
        raise ValueError("unit must be 'ms' or 's'")
    return events.withColumn("event_time", epoch_ms_to_timestamp(ts))


def timed_events(records: DataFrame, fields=("namespace",), unit: str = "ms") -> DataFrame:
    """Events with an event time, reduced to ``fields`` plus ``event_time``.

    This is the input of every windowed count: untimed events are dropped,
    repeated deliveries count each time."""
    wanted = tuple(dict.fromkeys((*fields, "timestamp")))
    events = with_event_time(parse_events(records, wanted, keep=()), unit)
    return events.where(F.col("event_time").isNotNull()).select(*fields, "event_time")


def with_bot_flag(events: DataFrame) -> DataFrame:
    """Add boolean ``is_bot``: true only when ``bot`` is exactly 'true'."""
    return events.withColumn("is_bot", is_bot(F.col("bot")))


def event_objects(records: DataFrame, fields=EVENT_FIELDS, keep=()) -> DataFrame:
    """Only the records whose value is a JSON object (lenient policy), parsed."""
    text = payload_text(records)
    return (
        records.where(lenient_is_object(text))
        .select(*keep, lenient_fields(text, fields).alias("_e"))
        .select(*keep, *[F.col("_e")[f].alias(f) for f in fields])
    )
