"""DuckDB reference SQL for the table-keeping jobs."""

from .events_sql import with_events
from .ingest_sql import FEED_TO_TOPIC_SQL

BACKFILL_COUNTS_SQL = with_events("SELECT * FROM counts")

WINDOW_LAYOUTS_SQL = with_events("SELECT * FROM counts")

TOP_NAMESPACES_SQL = with_events(
    """SELECT namespace, sum(change_count)::BIGINT AS total_edits FROM counts GROUP BY namespace
    ORDER BY total_edits DESC, namespace ASC NULLS FIRST LIMIT 10"""
)

ENRICHED_ACTIVITY_SQL = with_events(
    """SELECT c.window_start, c.window_end, c.namespace, l.label AS namespace_label, l.description,
        l.type AS namespace_type, c.change_count,
        rank() OVER (PARTITION BY c.window_start ORDER BY c.change_count DESC)::INTEGER AS activity_rank
    FROM counts c LEFT JOIN namespace_labels l ON l.namespace = c.namespace
    ORDER BY c.window_start DESC, c.change_count DESC, c.namespace ASC NULLS LAST"""
)

ANOMALY_SUMMARY_SQL = with_events(
    """SELECT "user", max(user_edit_count) AS peak_edits_per_min, count(*)::BIGINT AS flagged_windows,
        min(window_start) AS first_flagged, max(window_start) AS last_flagged
    FROM flagged GROUP BY "user"
    ORDER BY peak_edits_per_min DESC, "user" ASC NULLS FIRST LIMIT 20"""
)

FLAGGED_MINUTE_CONTEXT_SQL = with_events(
    """SELECT f.window_start, flagged_users, flagged_changes, all_changes, flagged_changes / all_changes AS flagged_share,
        b.namespace AS busiest_namespace, l.label AS busiest_label
    FROM (SELECT window_start, count(*) AS flagged_users, sum(user_edit_count) AS flagged_changes FROM flagged GROUP BY ALL) f
    JOIN (SELECT window_start, count(*) AS all_changes FROM tumbling GROUP BY ALL) USING (window_start)
    JOIN (SELECT window_start, namespace FROM tumbling GROUP BY window_start, namespace
        QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, namespace NULLS FIRST) = 1) b USING (window_start)
    LEFT JOIN namespace_labels l ON l.namespace = b.namespace"""
)

# The shared event expressions read the payloads published from the capture.
CAPTURE_TO_REPORTS_SQL = (
    f"""WITH RECURSIVE topic_records AS (
    SELECT 0 AS "partition", line_no AS "offset", now() AS "timestamp", encode(payload) AS value FROM ({FEED_TO_TOPIC_SQL})
),
"""
    + with_events(
        """SELECT window_start, window_end, c.namespace, label AS namespace_label, description, type AS namespace_type, change_count,
        rank() OVER (PARTITION BY window_start ORDER BY change_count DESC) AS activity_rank
    FROM counts c LEFT JOIN namespace_labels l ON l.namespace = c.namespace"""
    ).removeprefix("WITH RECURSIVE ")
)
