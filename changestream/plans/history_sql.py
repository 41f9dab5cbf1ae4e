"""DuckDB reference SQL for the jobs over the long-retention topic
(``topic_history``).  Tests compare each job with its statement."""

from .events_sql import with_events


def _with_history(select: str) -> str:
    return with_events(select, "topic_history")


NAMESPACE_HOUR_BASELINE_SQL = _with_history(
    """, hour_counts AS (
        SELECT namespace, floor("timestamp" / 3600000.0)::BIGINT AS n, count(*) AS changes FROM timed GROUP BY ALL
    ),
    earlier AS (
        SELECT namespace, n, changes,
            (SELECT count(DISTINCT h.n) FROM hour_counts h WHERE h.n < c.n AND (c.n - h.n) % 24 = 0) AS earlier_days,
            (SELECT coalesce(sum(h.changes), 0) FROM hour_counts h
             WHERE h.n < c.n AND (c.n - h.n) % 24 = 0 AND h.namespace IS NOT DISTINCT FROM c.namespace) AS seen
        FROM hour_counts c
    )
    SELECT namespace, epoch_ms(n * 3600000) AS hour, changes, earlier_days,
        CASE WHEN earlier_days > 0 THEN seen / earlier_days END AS usual_changes,
        CASE WHEN earlier_days > 0 THEN changes > 5 AND changes > 2 * seen / earlier_days END AS unusual
    FROM earlier"""
)

CO_EDITING_GROUPS_SQL = _with_history(
    """, pages AS (
        SELECT DISTINCT "user" AS u, j ->> '$.wiki' AS wiki, title FROM events
        WHERE "user" IS NOT NULL AND j ->> '$.wiki' IS NOT NULL AND title IS NOT NULL
    ),
    sizes AS (SELECT u, count(*) AS n FROM pages GROUP BY u),
    links AS (
        SELECT a.u AS a, b.u AS b FROM pages a JOIN pages b ON a.wiki = b.wiki AND a.title = b.title AND a.u <> b.u
        JOIN sizes m ON m.u = a.u JOIN sizes n ON n.u = b.u
        GROUP BY a.u, b.u, m.n, n.n HAVING count(*) >= 3 AND 2 * count(*) >= m.n + n.n - count(*)
    ),
    reached AS (
        SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
    )
    SELECT a AS "user", min(b) AS "group", count(*) AS members, (SELECT count(*) FROM links l WHERE l.a = r.a) AS links
    FROM reached r GROUP BY a"""
)

_PAGE_EVENTS = """, page_events AS (
        SELECT "partition", "offset", ingest_time, "timestamp" AS t, type, "user" AS u, j ->> '$.wiki' AS wiki, title,
            TRY_CAST(j ->> '$.length.old' AS BIGINT) AS old, TRY_CAST(j ->> '$.length.new' AS BIGINT) AS new,
            TRY_CAST(j ->> '$.revision.new' AS BIGINT) AS revision
        FROM timed
    )"""

LOG_ACTIONS_LAST_EDIT_SQL = _with_history(
    _PAGE_EVENTS + """
    SELECT l."partition", l."offset", l.wiki, l.title, l.u AS action_by, epoch_ms(l.t) AS action_time,
        e.u AS last_edit_by, epoch_ms(e.t) AS last_edit_time, l.t - e.t AS since_edit_ms
    FROM page_events l LEFT JOIN page_events e ON e.type = 'edit' AND e.wiki = l.wiki AND e.title = l.title AND e.t <= l.t
    WHERE l.type = 'log'
    QUALIFY row_number() OVER (
        PARTITION BY l."partition", l."offset" ORDER BY e.t DESC NULLS LAST, e.ingest_time DESC, e."partition" DESC, e."offset" DESC
    ) = 1"""
)

UNDONE_EDITS_SQL = _with_history(
    _PAGE_EVENTS + """, edits AS (
        SELECT * FROM page_events
        WHERE type = 'edit' AND wiki IS NOT NULL AND title IS NOT NULL AND old IS NOT NULL AND new IS NOT NULL AND revision IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY wiki, revision ORDER BY ingest_time, "partition", "offset") = 1
    )
    SELECT e.wiki, e.revision, e.title, e.u AS "user", epoch_ms(e.t) AS edit_time, f.u AS undone_by,
        f.revision AS undone_revision, f.t - e.t AS undone_after_ms
    FROM edits e JOIN edits f ON f.wiki = e.wiki AND f.title = e.title AND f.new = e.old
    WHERE e.old <> e.new AND f.revision > e.revision AND f.t - e.t BETWEEN 0 AND 3600000 AND f.u IS DISTINCT FROM e.u
    QUALIFY row_number() OVER (PARTITION BY e.wiki, e.revision ORDER BY f.revision) = 1"""
)

DAILY_WAREHOUSE_LOAD_SQL = _with_history(
    """SELECT CAST(epoch_ms("timestamp") AS DATE) AS day, namespace, count(*) AS changes,
        count_if(bot IS NOT DISTINCT FROM 'true') AS bot_changes, count(DISTINCT "user") AS editors,
        count(DISTINCT CAST(ingest_time AT TIME ZONE 'UTC' AS DATE)) AS loads
    FROM timed GROUP BY ALL"""
)
