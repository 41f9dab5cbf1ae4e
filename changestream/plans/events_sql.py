r"""DuckDB SQL shared by the reference queries: the topic's events under the
lenient parsing policy, and the window assignments.

DuckDB's JSON parser rejects single-quoted names and text after the value,
which the lenient policy accepts, so the text is repaired first: quoted
names are rewritten with double quotes, and failing that the shortest
prefix ending in '}' that parses is taken.  These statements serve as
independent references for the Spark jobs in tests."""

# Common table expressions, to be followed by a final SELECT.
EVENTS_CTES = r"""
topic_text AS (
    SELECT "partition", "offset", "timestamp" AS ingest_time, decode(value) AS t
    FROM topic_records
),
repaired AS (
    SELECT *, CASE
        WHEN json_valid(t) THEN t
        WHEN json_valid(regexp_replace(t, '''([^''"]*)''(\s*):', '"\1"\2:', 'g'))
            THEN regexp_replace(t, '''([^''"]*)''(\s*):', '"\1"\2:', 'g')
        ELSE (SELECT substr(t, 1, i) FROM range(1, length(t) + 1) r(i)
              WHERE substr(t, i, 1) = '}' AND json_valid(substr(t, 1, i))
              ORDER BY i LIMIT 1)
    END AS j
    FROM topic_text
),
events AS (
    SELECT "partition", "offset", ingest_time, j,
        CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.id' AS BIGINT) END AS id,
        j ->> '$.type' AS type,
        j ->> '$.title' AS title,
        j ->> '$.user' AS "user",
        j ->> '$.bot' AS bot,
        CASE WHEN json_type(j, '$.namespace') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.namespace' AS BIGINT) END AS namespace,
        CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.timestamp' AS BIGINT) END AS "timestamp"
    FROM repaired
),
timed AS (
    SELECT *, "timestamp" - ((("timestamp" % 30000) + 30000) % 30000) AS half_ms,
              "timestamp" - ((("timestamp" % 60000) + 60000) % 60000) AS minute_ms
    FROM events WHERE "timestamp" IS NOT NULL
),
sliding AS (
    SELECT timed.*, epoch_ms(half_ms - o) AS window_start, epoch_ms(half_ms - o + 60000) AS window_end
    FROM timed, (VALUES (0), (30000)) offsets(o)
),
tumbling AS (
    SELECT timed.*, epoch_ms(minute_ms) AS window_start, epoch_ms(minute_ms + 60000) AS window_end
    FROM timed
),
counts AS (
    SELECT window_start, window_end, namespace, count(*)::BIGINT AS change_count
    FROM sliding GROUP BY ALL
),
user_minutes AS (
    SELECT "user", window_start, window_end, count(*)::BIGINT AS user_edit_count,
           count_if(bot IS NOT DISTINCT FROM 'true')::BIGINT AS bot_events
    FROM tumbling GROUP BY ALL
),
flagged AS (
    SELECT "user", window_start, window_end, user_edit_count, user_edit_count > 5 AS anomaly
    FROM user_minutes WHERE user_edit_count > 5
)
"""


def with_events(select: str, table: str = "topic_records") -> str:
    """A complete statement: the shared expressions over ``table``, followed by
    ``select``."""
    return "WITH RECURSIVE " + EVENTS_CTES.strip().replace("topic_records", table) + "\n" + select.strip()


# Archive rows under the strict policy (DuckDB's validator, plus a leading
# '{'), with defaults, row key and the latest record per key.
ARCHIVE_CTES = r"""
archive_text AS (
    SELECT "partition", "offset", epoch_ms("timestamp") AS write_ms, decode(value) AS t
    FROM topic_records
),
archive_docs AS (
    SELECT * FROM archive_text
    WHERE json_valid(t) AND regexp_matches(t, '^[ \t\n\r]*\{')
),
archive_rows AS (
    SELECT "partition", "offset", write_ms,
        coalesce(t ->> '$.id', '') AS id,
        coalesce(t ->> '$.type', '') AS type,
        coalesce(t ->> '$.title', '') AS title,
        coalesce(t ->> '$.user', '') AS "user",
        coalesce(t ->> '$.bot', 'false') AS bot,
        coalesce(t ->> '$.namespace', '0') AS namespace,
        coalesce(t ->> '$.timestamp', CAST(write_ms AS VARCHAR)) AS "timestamp"
    FROM archive_docs
),
keyed_rows AS (
    SELECT 'NS' || namespace || '_' || "timestamp" || '_' || id AS row_key, *
    FROM archive_rows
),
archive AS (
    SELECT row_key, id, type, title, "user", bot, namespace, "timestamp", write_ms
    FROM keyed_rows
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY write_ms DESC, "partition" DESC, "offset" DESC) = 1
)
"""


def with_archive(select: str) -> str:
    """A complete statement over the archive built from the topic."""
    return "WITH " + ARCHIVE_CTES.strip() + "\n" + select.strip()


def with_events_and_archive(select: str) -> str:
    return "WITH " + EVENTS_CTES.strip() + ",\n" + ARCHIVE_CTES.strip() + "\n" + select.strip()
