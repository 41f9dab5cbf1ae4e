"""The keyed archive of raw change events.

An archive row holds the seven event fields as text under the row key
``NS{namespace}_{timestamp}_{id}``.  Rows come from topic records whose value
is a strict JSON object; missing or null fields take defaults first ('' for
id, type, title and user, 'false' for bot, '0' for namespace and the record's
ingest time for timestamp).  A repeated key replaces the earlier row: the
record with the latest (ingest time, partition, offset) wins.

Exports of the archive are cells ``(row_key, column, value, version)`` with
column ``event:<field>``; several versions of a cell may exist and the
greatest version is current.

Every "latest per key" step here is a max-by aggregate, which Spark reduces
map-side before the shuffle, so a key repeated many times never gathers its
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json import EVENT_FIELDS, exact_number_text, is_strict_object, text_fields_schema
from ..functions.text import base64_text, text_as_number, unbase64_text
from .events import payload_text

FAMILY = "event"
# Default text for each archived field when the payload lacks it or holds
# null; the timestamp default is the record's ingest time.
FIELD_DEFAULTS = {
    "id": "",
    "type": "",
    "title": "",
    "user": "",
    "bot": "false",
    "namespace": "0",
}


def row_key(namespace: Column, timestamp: Column, id_: Column) -> Column:
    """``NS{namespace}_{timestamp}_{id}`` from already-defaulted text fields."""
    return F.concat(F.lit("NS"), namespace, F.lit("_"), timestamp, F.lit("_"), id_)


def archive_rows(records: DataFrame, keep=("partition", "offset"), validated: bool = False) -> DataFrame:
    """One archive row per record whose value is a strict JSON object,
    repeated deliveries included.  Columns: ``keep``, row_key, the seven
    fields as text and ``write_ms`` (the record's ingest time, epoch ms).
    With ``validated`` the records are known to be strict objects already."""
    text = payload_text(records)
    objects = records if validated else records.where(is_strict_object(text))
    # the parsed struct gets its own projection so that the parser runs once
    # per record, not once per field reference
    parsed = objects.select(
        *keep,
        F.unix_millis(F.col("timestamp")).alias("write_ms"),
        text.alias("_t"),
        F.from_json(text, text_fields_schema(EVENT_FIELDS)).alias("_e"),
    )
    texts = parsed.select(
        *keep,
        "write_ms",
        *[exact_number_text(F.col(f"_e.{f}"), F.col("_t"), f).alias(f) for f in EVENT_FIELDS],
    )
    return with_row_key(apply_defaults(texts, F.col("write_ms")), keep)


def apply_defaults(rows: DataFrame, ingest_ms: Column) -> DataFrame:
    """Fill null fields: '' for id, type, title and user, 'false' for bot,
    '0' for namespace and the ingest time (epoch ms) for timestamp.  Only
    nulls are replaced; '0', '' and 'False' stay as given."""
    filled = {name: F.coalesce(F.col(name), F.lit(default)) for name, default in FIELD_DEFAULTS.items()}
    filled["timestamp"] = F.coalesce(F.col("timestamp"), ingest_ms.cast("string"))
    return rows.withColumns(filled)


def with_row_key(rows: DataFrame, keep=()) -> DataFrame:
    """Add ``row_key`` from the defaulted namespace, timestamp and id."""
    others = [c for c in rows.columns if c not in (*keep, *EVENT_FIELDS)]
    return rows.select(
        *keep,
        row_key(F.col("namespace"), F.col("timestamp"), F.col("id")).alias("row_key"),
        *EVENT_FIELDS,
        *others,
    )


def latest_rows(rows: DataFrame, order: tuple[str, ...] = ("write_ms", "partition", "offset")) -> DataFrame:
    """One row per ``row_key``: the row greatest in ``order`` wins.

    Columns: row_key, the seven fields, then the ``order`` columns."""
    payload = F.struct(*EVENT_FIELDS, *order)
    winner = F.max_by(payload, F.struct(*order))
    return rows.groupBy("row_key").agg(winner.alias("_r")).select(
        "row_key", *[F.col(f"_r.{c}").alias(c) for c in (*EVENT_FIELDS, *order)]
    )


def archive_from_records(records: DataFrame) -> DataFrame:
    """The archive a topic fills: one row per row key, the latest record
    winning.  Columns: row_key and the seven fields as text."""
    return latest_rows(archive_rows(records)).select("row_key", *EVENT_FIELDS)


def to_cells(rows: DataFrame, family: str = FAMILY) -> DataFrame:
    """Each archive row as seven cells ``(row_key, column, value)`` with
    ``column = family + ':' + field``."""
    pairs = ", ".join(f"'{family}:{f}', `{f}`" for f in EVENT_FIELDS)
    return rows.select(
        "row_key", F.expr(f"stack({len(EVENT_FIELDS)}, {pairs}) AS (column, value)")
    )


def cells_base64(cells: DataFrame) -> DataFrame:
    """Cells encoded for bulk export: base64 of the UTF-8 bytes of row key,
    column and value, each on one line."""
    return cells.select(
        base64_text(F.col("row_key")).alias("key_b64"),
        base64_text(F.col("column")).alias("column_b64"),
        base64_text(F.col("value")).alias("value_b64"),
    )


def cell_field(column: Column) -> Column:
    """The field a cell column names: the text between the first and second
    ':' (all the rest when there is no second ':')."""
    return F.split_part(column, F.lit(":"), F.lit(2))


def from_cells(
    cells: DataFrame, family: str = FAMILY, exact: bool = True, with_version: bool = False
) -> DataFrame:
    """Rebuild one row per ``row_key`` from its cells, the newest version of
    each field winning; absent fields stay null.

    With ``exact`` a field's cells are those named exactly ``family:field``;
    otherwise the field is read from the column name (``cell_field``).  With
    ``with_version`` the row also carries ``version``: the key's greatest
    cell version, its write time."""
    if exact:
        names = [f"{family}:{f}" for f in EVENT_FIELDS]
        field = F.when(
            F.col("column").isin(names), F.expr(f"substr(column, {len(family) + 2})")
        )
    else:
        field = cell_field(F.col("column"))
    tagged = cells.select("row_key", field.alias("_f"), "value", "version")
    aggs = [
        F.max_by(
            F.when(F.col("_f") == name, F.col("value")),
            F.when(F.col("_f") == name, F.struct("version", "value")),
        ).alias(name)
        for name in EVENT_FIELDS
    ]
    if with_version:
        aggs.append(F.max("version").alias("version"))
    return tagged.groupBy("row_key").agg(*aggs)


def compact_cells(cells: DataFrame) -> DataFrame:
    """Keep the newest version of every ``(row_key, column)`` cell."""
    newest = F.max_by(F.struct("value", "version"), F.struct("version", "value"))
    return cells.groupBy("row_key", "column").agg(newest.alias("_c")).select(
        "row_key", "column", "_c.value", "_c.version"
    )


def merge_archive(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert ``new_rows`` into ``old_rows`` by ``row_key``.

    Both carry the seven fields and ``write_ms``.  A key in both takes all
    its fields from the side written later; the new side wins a tie."""
    sides = old_rows.select("row_key", *EVENT_FIELDS, "write_ms", F.lit(0).alias("_side")).unionByName(
        new_rows.select("row_key", *EVENT_FIELDS, "write_ms", F.lit(1).alias("_side"))
    )
    winner = F.max_by(F.struct(*EVENT_FIELDS), F.struct("write_ms", "_side"))
    return sides.groupBy("row_key").agg(winner.alias("_r")).select(
        "row_key", *[F.col(f"_r.{f}").alias(f) for f in EVENT_FIELDS]
    )


def missing_events(cells: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The rows of ``new_rows`` that the archive ``cells`` lack: all of a row
    (``reason`` 'missing') or some of its fields ('partial').

    Archived fields keep their values.  ``absent`` lists the columns to write,
    ``write_ms`` the time to write them with."""
    archived = from_cells(cells, with_version=True)
    old = archived.select("row_key", "version", *[F.col(f).alias(f"_{f}") for f in EVENT_FIELDS])
    absent = F.array_compact(F.array(*[F.when(F.col(f"_{f}").isNull(), F.lit(f"{FAMILY}:{f}")) for f in EVENT_FIELDS]))
    return new_rows.join(old, "row_key", "left").where(F.size(absent) > 0).select(
        "row_key",
        F.when(F.col("version").isNull(), "missing").otherwise("partial").alias("reason"),
        *[F.coalesce(f"_{f}", f).alias(f) for f in EVENT_FIELDS],
        absent.alias("absent"),
        "write_ms",
    )


def repair_cells(missing: DataFrame) -> DataFrame:
    """The cells that complete the archive, from ``missing_events``."""
    wanted = missing.select("row_key", F.explode("absent").alias("column"), F.col("write_ms").alias("version"), *EVENT_FIELDS)
    value = F.coalesce(*[F.when(F.col("column") == f"{FAMILY}:{f}", F.col(f)) for f in EVENT_FIELDS])
    return wanted.select("row_key", "column", value.alias("value"), "version")


# One line of a bulk export: rows of cells, all texts in base64.
EXPORT_SCHEMA = "Row array<struct<key: string, Cell: array<struct<column: string, `$`: string>>>>"


def export_lines(cells: DataFrame) -> DataFrame:
    """One JSON line (``value``) per row key with the newest version of its cells."""
    cell = F.struct(base64_text(F.col("column")).alias("column"), base64_text(F.col("value")).alias("$"))
    rows = compact_cells(cells).groupBy("row_key").agg(F.collect_list(cell).alias("Cell"))
    row = F.struct(base64_text(F.col("row_key")).alias("key"), "Cell")
    return rows.select(F.to_json(F.struct(F.array(row).alias("Row"))).alias("value"))


def import_lines(lines: DataFrame) -> DataFrame:
    """Event rows from the lines of a bulk export, in any order of lines and
    cells.  Where several columns name a field, the least column name counts."""
    rows = lines.select(F.explode(F.from_json("value", EXPORT_SCHEMA)["Row"]).alias("r"))
    cells = F.transform("r.Cell", lambda c: F.struct(unbase64_text(c["column"]).alias("column"), unbase64_text(c["$"]).alias("value")))
    decoded = rows.select(unbase64_text(F.col("r.key")).alias("row_key"), F.explode(F.array(cells)).alias("cells"))

    def field(name):
        return F.array_min(F.filter("cells", lambda c: cell_field(c["column"]) == name))["value"].alias(name)

    return decoded.select("row_key", *[field(f) for f in EVENT_FIELDS])


def numeric_timestamp(rows: DataFrame) -> Column:
    return text_as_number(F.col("timestamp"))


def recency_order(rows: DataFrame) -> list[Column]:
    """Newest first by the timestamp read as a number (non-numeric last),
    ties by row key."""
    return [numeric_timestamp(rows).desc_nulls_last(), F.col("row_key").asc()]


def recent_events(rows: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recent archive rows (a top-k, not a full sort)."""
    return rows.orderBy(*recency_order(rows)).limit(n)


#: The candidates for the newest events meet in at most so many tasks.
NEWEST_TASKS = 64


def newest_from_records(records: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recent rows of the archive that a topic fills.

    Each task keeps only the rows of its own ``n`` newest keys, so all others are
    neither shuffled nor reduced by key.  A key's timestamp is part of it, so all
    records of a key stay or go together."""
    rows = archive_rows(records).withColumns(
        {"_at": text_as_number(F.col("timestamp")), "_task": F.spark_partition_id() % NEWEST_TASKS}
    )
    order = Window.partitionBy("_task").orderBy(F.col("_at").desc_nulls_last(), "row_key")
    near = rows.withColumn("_place", F.dense_rank().over(order)).where(F.col("_place") <= n)
    return recent_events(latest_rows(near).select("row_key", *EVENT_FIELDS), n)


def scan_first(rows: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows in row-key order, as a capped key scan returns them."""
    return rows.orderBy("row_key").limit(n)


def recent_events_scanned(rows: DataFrame, scan_limit: int = 50) -> DataFrame:
    """The first ``scan_limit`` rows by key, then ordered newest first.

    This reproduces dashboards that cap the key scan before sorting; it shows
    the oldest rows of the lowest key prefix, not the newest events."""
    head = scan_first(rows, scan_limit)
    return head.orderBy(*recency_order(head))


def recent_by_namespace(rows: DataFrame, n: int = 50) -> DataFrame:
    """Per namespace text, the ``n`` newest rows with ``rank`` 1..n.

    A row-number filter over a window, which Spark plans with a per-partition
    group limit before the shuffle, so a busy namespace sends at most ``n``
    rows per task."""
    w = Window.partitionBy("namespace").orderBy(*recency_order(rows))
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "row_key", "namespace", "rank", "id", "type", "title", "user", "bot", "timestamp"
    )
