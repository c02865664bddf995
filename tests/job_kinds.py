"""Map deterministic jobs to the reference definitions of their expected results."""

STREAM_DEFINITIONS = {
    "stream_validate_lines": "line_outcomes",
    "stream_dedup_listens": "dedup_staging",
    "stream_resolve_keys": "tagged_listens",
    "stream_top_users": "top_users_by_listens",
    "stream_first_song_per_user": "first_staged_songs",
    "stream_top_days_per_user": "busiest_staged_days",
    "stream_rolling_active_users": "rolling_active_users",
    "stream_listening_sessions": "staged_sessions",
}
