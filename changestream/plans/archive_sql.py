"""DuckDB reference SQL for the archive jobs, over views named after the
tables (topic_records, archive_cells, namespace_labels)."""

from .events_sql import with_archive, with_events_and_archive

_FIELDS = ("id", "type", "title", "user", "bot", "namespace", "timestamp")

# Newest-version value of each field per row key; ``field_expr`` names the
# field a cell belongs to.
def _cells_to_rows(field_expr: str) -> str:
    picks = ",\n        ".join(
        f"arg_max(value, (version, value)) FILTER (WHERE {field_expr} = '{f}') AS \"{f}\"" for f in _FIELDS
    )
    return f"SELECT row_key,\n        {picks}\n    FROM archive_cells GROUP BY row_key"


_EXACT_FIELD = "CASE WHEN starts_with(\"column\", 'event:') THEN substr(\"column\", 7) END"
_SPLIT_FIELD = "split_part(\"column\", ':', 2)"

ARCHIVE_ROWS_SQL = with_archive(
    """SELECT "partition", "offset", row_key, id, type, title, "user", bot, namespace, "timestamp"
    FROM keyed_rows"""
)

EVENT_CELLS_SQL = with_archive(
    """SELECT row_key, 'event:' || f AS "column", v AS value FROM archive,
        LATERAL (VALUES ('id', archive.id), ('type', archive.type), ('title', archive.title), ('user', archive."user"), ('bot', archive.bot),
                        ('namespace', archive.namespace), ('timestamp', archive."timestamp")) cells(f, v)"""
)

EVENT_CELLS_BASE64_SQL = with_archive(
    """SELECT to_base64(encode(row_key)) AS key_b64, to_base64(encode('event:' || f)) AS column_b64,
        to_base64(encode(v)) AS value_b64 FROM archive,
        LATERAL (VALUES ('id', archive.id), ('type', archive.type), ('title', archive.title), ('user', archive."user"), ('bot', archive.bot),
                        ('namespace', archive.namespace), ('timestamp', archive."timestamp")) cells(f, v)"""
)

CELLS_TO_EVENTS_SQL = _cells_to_rows(_SPLIT_FIELD)

ARCHIVE_SCAN_SQL = f"SELECT * FROM ({_cells_to_rows(_EXACT_FIELD)}) ORDER BY row_key"

ARCHIVE_SCAN_FIRST_SQL = f"SELECT * FROM ({_cells_to_rows(_EXACT_FIELD)}) ORDER BY row_key LIMIT 100"

ARCHIVE_COMPACT_SQL = """SELECT row_key, "column", arg_max(value, (version, value)) AS value, max(version) AS version
    FROM archive_cells GROUP BY row_key, "column" """

ARCHIVE_MERGE_SQL = with_archive(
    f"""SELECT row_key, id, type, title, "user", bot, namespace, "timestamp" FROM (
        SELECT *, 0 AS side FROM (
            SELECT o.*, v.write_ms FROM ({_cells_to_rows(_EXACT_FIELD)}) o
            JOIN (SELECT row_key, max(version) AS write_ms FROM archive_cells GROUP BY row_key) v USING (row_key))
        UNION ALL BY NAME
        SELECT row_key, id, type, title, "user", bot, namespace, "timestamp", write_ms, 1 AS side FROM archive)
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY write_ms DESC, side DESC) = 1"""
)

_RECENT_ORDER = 'TRY_CAST("timestamp" AS DOUBLE) DESC NULLS LAST, row_key ASC'
_ROW = 'row_key, id, type, title, "user", bot, namespace, "timestamp"'

RECENT_EVENTS_SQL = with_archive(f"SELECT {_ROW} FROM archive ORDER BY {_RECENT_ORDER} LIMIT 50")

RECENT_EVENTS_SCANNED_SQL = with_archive(
    f"SELECT * FROM (SELECT {_ROW} FROM archive ORDER BY row_key LIMIT 50) ORDER BY {_RECENT_ORDER}"
)

RECENT_EVENTS_BY_NAMESPACE_SQL = with_archive(
    f"""SELECT row_key, namespace, rank, id, type, title, "user", bot, "timestamp" FROM (
        SELECT *, row_number() OVER (PARTITION BY namespace ORDER BY {_RECENT_ORDER})::INTEGER AS rank
        FROM archive) WHERE rank <= 50"""
)

_FEED_PROJECTION = """SELECT a.row_key,
        CASE WHEN TRY_CAST(a."timestamp" AS DOUBLE) IS NOT NULL
             THEN strftime(epoch_ms(floor(TRY_CAST(a."timestamp" AS DOUBLE))::BIGINT), '%H:%M:%S') END AS time,
        a.title, a."user", coalesce(l.label, 'NS:' || a.namespace) AS namespace_label, a.type,
        CASE WHEN a.bot = 'true' THEN 'Bot' ELSE 'Human' END AS kind"""

FEED_ROWS_SQL = with_archive(
    f"""{_FEED_PROJECTION}
    FROM archive a LEFT JOIN namespace_labels l ON l.namespace = TRY_CAST(a.namespace AS BIGINT)"""
)

LIVE_FEED_SQL = with_archive(
    f"""{_FEED_PROJECTION}
    FROM (SELECT * FROM archive ORDER BY {_RECENT_ORDER} LIMIT 20) a
    LEFT JOIN namespace_labels l ON l.namespace = TRY_CAST(a.namespace AS BIGINT)
    ORDER BY TRY_CAST(a."timestamp" AS DOUBLE) DESC NULLS LAST, a.row_key ASC"""
)

OVERVIEW_STATS_SQL = with_events_and_archive(
    """SELECT (SELECT 2 * count(*) FROM timed)::BIGINT AS total_edits,
        count(*)::BIGINT AS total_events,
        count_if(bot = 'true')::BIGINT AS bot_edits,
        (count(*) - count_if(bot = 'true'))::BIGINT AS human_edits
    FROM archive"""
)

OVERVIEW_STATS_SAMPLED_SQL = with_events_and_archive(
    """SELECT (SELECT 2 * count(*) FROM timed)::BIGINT AS total_edits,
        count(*)::BIGINT AS total_events,
        count_if(bot = 'true')::BIGINT AS bot_edits,
        (count(*) - count_if(bot = 'true'))::BIGINT AS human_edits
    FROM (SELECT * FROM archive ORDER BY row_key LIMIT 100)"""
)

_KEPT = ", ".join(f'coalesce(o."{f}", a."{f}") AS "{f}"' for f in _FIELDS)
_INCOMPLETE = " OR ".join(f'o."{f}" IS NULL' for f in _FIELDS)

ARCHIVE_REPAIR_SQL = with_archive(
    f"""SELECT a.row_key, CASE WHEN o.row_key IS NULL THEN 'missing' ELSE 'partial' END AS reason, {_KEPT}
    FROM archive a LEFT JOIN ({_cells_to_rows(_EXACT_FIELD)}) o USING (row_key) WHERE {_INCOMPLETE}"""
)
