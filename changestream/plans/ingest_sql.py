"""DuckDB reference SQL for the ingest jobs."""

from .events_sql import with_events

# Unicode White_Space characters, for trimming feed payloads.
_UNICODE_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

PARSE_EVENTS_SQL = with_events(
    """SELECT "partition", "offset", id, type, title, "user", bot, bot IS NOT DISTINCT FROM 'true' AS is_bot,
        namespace, "timestamp", epoch_ms("timestamp") AS event_time
    FROM events"""
)

MALFORMED_EVENTS_SQL = f"""SELECT "partition", "offset", decode(value) AS value,
    CASE WHEN json_valid(decode(value)) THEN 'not_object' ELSE 'not_json' END AS reason
    FROM topic_records
    WHERE value IS NULL OR NOT coalesce(json_valid(decode(value)), false)
       OR NOT regexp_matches(decode(value), '^[ \\t\\n\\r]*\\{{')"""

_DECODED = f"""SELECT line_no,
        regexp_replace(regexp_replace(substr(value, 6), '^{_UNICODE_WS}+', ''), '{_UNICODE_WS}+$', '') AS payload
    FROM feed_lines WHERE starts_with(value, 'data:')"""

DECODE_FEED_ALL_SQL = f"SELECT line_no, payload, coalesce(json_valid(payload), false) AS valid FROM ({_DECODED})"

FEED_TO_TOPIC_SQL = f"""SELECT line_no, NULL::BLOB AS key, payload FROM ({_DECODED})
    WHERE coalesce(json_valid(payload), false)"""

LATE_ARRIVALS_SQL = with_events(
    """SELECT "partition", "offset", id, epoch_ms("timestamp") AS event_time, ingest_time::TIMESTAMP AS ingest_time,
        epoch_ms(ingest_time) - "timestamp" AS lateness_ms
    FROM events WHERE "timestamp" IS NOT NULL AND epoch_ms(ingest_time) - "timestamp" > 60000"""
)

TIMESTAMP_UNIT_AUDIT_SQL = with_events(
    """SELECT CASE WHEN "timestamp" IS NULL THEN 'missing'
                WHEN "timestamp" >= 100000000000 AND "timestamp" < 100000000000000 THEN 'milliseconds'
                WHEN "timestamp" >= 100000000 AND "timestamp" < 100000000000 THEN 'seconds'
                ELSE 'other' END AS unit,
        count(*)::BIGINT AS events, min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
    FROM events WHERE json_type(j) = 'OBJECT' GROUP BY unit"""
)

LABELS_CSV_SQL = "SELECT namespace::INTEGER AS namespace, label, description, type FROM namespace_labels"

TOPIC_HEALTH_REPORT_SQL = r"""
WITH checked AS (
    SELECT *, CASE WHEN json_valid(decode(value)) AND regexp_matches(decode(value), '^[ \t\n\r]*\{') THEN decode(value) END AS j
    FROM topic_records
),
fields AS (
    SELECT *,
        CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN j ->> '$.id' END AS id,
        CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.timestamp' AS BIGINT) END AS event_ms
    FROM checked
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS delivery FROM fields
)
SELECT date_trunc('hour', "timestamp") AS hour, "partition", count(*) AS records, count_if(j IS NULL) AS rejected,
    count_if(id IS NOT NULL AND delivery > 1) AS repeated, count_if(j IS NOT NULL AND event_ms IS NULL) AS untimed,
    count_if(epoch_ms("timestamp") - event_ms > 60000) AS late
FROM numbered GROUP BY ALL
"""
