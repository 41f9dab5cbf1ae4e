"""DuckDB reference SQL for stream jobs whose result does not depend on batches."""

from .events_sql import with_events, with_events_and_archive

STREAM_UNIQUE_CHANGES_SQL = with_events_and_archive("SELECT DISTINCT t AS value FROM archive_docs")

STREAM_FLAGGED_USER_ACTIONS_SQL = with_events(
    """SELECT f."user", f.window_start, f.user_edit_count, a."partition", a."offset", epoch_ms(a."timestamp") AS action_time, a.title
    FROM flagged f JOIN timed a ON a."user" = f."user" AND a.type = 'log'
        AND epoch_ms(a."timestamp") >= f.window_start AND epoch_ms(a."timestamp") < f.window_start + INTERVAL 6 MINUTES
    WHERE f.window_end <= (SELECT epoch_ms(max("timestamp")) - INTERVAL 1 MINUTE FROM timed)"""
)
