"""DuckDB reference SQL for the activity jobs, over views named after the
tables (topic_records, namespace_labels).  Tests compare each job with its
statement."""

from .events_sql import with_events

NAMESPACE_COUNTS_SQL = with_events("SELECT * FROM counts")

USER_COUNTS_SQL = with_events(
    'SELECT "user", window_start, window_end, user_edit_count FROM user_minutes'
)

ANOMALIES_SQL = with_events("SELECT * FROM flagged")

NAMESPACE_TOTALS_SQL = with_events(
    "SELECT namespace, sum(change_count)::BIGINT AS total_edits FROM counts GROUP BY namespace"
)

NAMESPACE_TOTALS_NON_OVERLAPPING_SQL = with_events(
    """SELECT namespace, sum(change_count)::BIGINT AS total_edits FROM counts
    WHERE epoch_ms(window_start) % 60000 = 0 GROUP BY namespace"""
)

TOTAL_EDITS_NON_OVERLAPPING_SQL = with_events(
    """SELECT coalesce(sum(change_count), 0)::BIGINT AS total_edits FROM counts
    WHERE epoch_ms(window_start) % 60000 = 0"""
)

TOP_NAMESPACES_LABELLED_SQL = with_events(
    """SELECT t.namespace,
        CASE WHEN t.namespace IS NOT NULL THEN coalesce(l.label, 'NS:' || t.namespace) END AS label,
        t.total_edits
    FROM (SELECT namespace, sum(change_count)::BIGINT AS total_edits FROM counts GROUP BY namespace) t
    LEFT JOIN namespace_labels l ON l.namespace = t.namespace
    ORDER BY t.total_edits DESC, t.namespace ASC NULLS FIRST LIMIT 10"""
)

LATEST_NAMESPACE_COUNTS_SQL = with_events(
    """SELECT namespace, change_count, window_start, window_end FROM counts
    QUALIFY row_number() OVER (PARTITION BY namespace ORDER BY window_start DESC) = 1"""
)

TOP_CURRENT_NAMESPACES_SQL = with_events(
    """SELECT c.namespace,
        CASE WHEN c.namespace IS NOT NULL THEN coalesce(l.label, 'NS:' || c.namespace) END AS label,
        c.change_count, c.window_start
    FROM (SELECT * FROM counts
          QUALIFY row_number() OVER (PARTITION BY namespace ORDER BY window_start DESC) = 1) c
    LEFT JOIN namespace_labels l ON l.namespace = c.namespace
    ORDER BY c.change_count DESC, c.namespace ASC NULLS FIRST LIMIT 8"""
)

_CARRIED_SERIES = """
    SELECT s.window_start, sum(c.change_count)::BIGINT AS total_edits
    FROM (SELECT DISTINCT window_start FROM counts) s
    JOIN (SELECT namespace, window_start, change_count,
                 lead(window_start) OVER (PARTITION BY namespace ORDER BY window_start) AS next_start
          FROM counts) c
      ON c.window_start <= s.window_start AND (c.next_start IS NULL OR c.next_start > s.window_start)
    GROUP BY s.window_start"""

EDIT_RATE_SQL = with_events(_CARRIED_SERIES)

EDIT_RATE_PER_WINDOW_SQL = with_events(
    "SELECT window_start, sum(change_count)::BIGINT AS total_edits FROM counts GROUP BY window_start"
)

RATE_TAIL_SQL = with_events(
    f"""SELECT * FROM ({_CARRIED_SERIES} ORDER BY window_start DESC LIMIT 20) ORDER BY window_start"""
)

ANOMALY_SUMMARY_ALL_SQL = with_events(
    """SELECT "user", max(user_edit_count) AS peak_edits_per_min, count(*)::BIGINT AS flagged_windows,
        min(window_start) AS first_flagged, max(window_start) AS last_flagged
    FROM flagged GROUP BY "user" """
)

RECENT_ANOMALIES_SQL = with_events(
    """SELECT * FROM flagged WHERE anomaly
    ORDER BY window_start DESC, "user" ASC NULLS FIRST LIMIT 20"""
)

DISPLAY_LABELS_SQL = with_events(
    """SELECT e.namespace, coalesce(l.label, 'NS:' || e.namespace) AS label
    FROM (SELECT DISTINCT namespace FROM events WHERE namespace IS NOT NULL) e
    LEFT JOIN namespace_labels l ON l.namespace = e.namespace"""
)

NAMESPACE_TYPE_ACTIVITY_SQL = with_events(
    """SELECT s.window_start, s.window_end, l.type AS namespace_type, count(*)::BIGINT AS change_count
    FROM sliding s LEFT JOIN namespace_labels l ON l.namespace = s.namespace
    GROUP BY ALL"""
)

ANOMALOUS_USER_NAMESPACES_SQL = with_events(
    """SELECT t."user", t.window_start, t.namespace, count(*)::BIGINT AS events
    FROM tumbling t
    JOIN flagged f ON f."user" IS NOT DISTINCT FROM t."user" AND f.window_start = t.window_start
    GROUP BY ALL"""
)

BOT_SHARE_BY_WINDOW_SQL = with_events(
    """SELECT window_start, window_end, namespace,
        count_if(bot IS NOT DISTINCT FROM 'true')::BIGINT AS bot_count,
        count_if(bot IS DISTINCT FROM 'true')::BIGINT AS human_count
    FROM sliding GROUP BY ALL"""
)

HUMAN_ANOMALIES_SQL = with_events(
    """SELECT "user", window_start, window_end, user_edit_count FROM user_minutes
    WHERE user_edit_count > 5 AND bot_events = 0"""
)

USER_ACTIVITY_PROFILE_SQL = with_events(
    """SELECT "user", sum(user_edit_count)::BIGINT AS events, count(*)::BIGINT AS active_minutes,
        max(user_edit_count)::BIGINT AS peak_per_minute,
        count_if(user_edit_count > 5)::BIGINT AS flagged_minutes,
        sum(bot_events)::BIGINT AS bot_events
    FROM user_minutes GROUP BY "user" """
)

USER_EDIT_SESSIONS_SQL = with_events(
    """SELECT "user", epoch_ms(min(ms)) AS first_edit, epoch_ms(max(ms)) AS last_edit, count(*) AS edits, max(ahead) AS peak_edits_per_min
    FROM (SELECT *, sum(opens) OVER (PARTITION BY "user" ORDER BY ms ROWS UNBOUNDED PRECEDING) AS session
        FROM (SELECT "user", "timestamp" AS ms,
                CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY "user" ORDER BY "timestamp") < 60000 THEN 0 ELSE 1 END AS opens,
                count(*) OVER (PARTITION BY "user" ORDER BY "timestamp" RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS ahead
            FROM timed))
    GROUP BY "user", session"""
)

ACTIVITY_SUBTOTALS_SQL = with_events(
    """SELECT grouping(wiki) = 0 AS by_wiki, grouping(namespace) = 0 AS by_namespace, grouping(type) = 0 AS by_type,
        wiki, namespace, type, count(*) AS changes, count_if(bot IS NOT DISTINCT FROM 'true') AS bot_changes,
        count(DISTINCT "user") AS editors
    FROM (SELECT *, j ->> '$.wiki' AS wiki FROM events WHERE json_type(j) = 'OBJECT')
    GROUP BY CUBE (wiki, namespace, type)"""
)
