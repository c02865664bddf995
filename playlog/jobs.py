"""Registry of jobs by name. Each job takes a SparkSession and the location of its tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from playlog.analytics import audience, charts, listeners, questions
from playlog.crosscheck import comparisons, raw_questions
from playlog.graphs import artists, songs
from playlog.ingest import repairs, steps, track_details
from playlog.maintenance import compaction, daily_counts, exports, removals
from playlog.models import forecasts, recommendations, segments, track_vectors
from playlog.quality import deliveries, monitors, stored
from playlog.sketches import counts, mirror_accounts
from playlog.streaming import intake, reports

Job = Callable[..., DataFrame]

_ALL_JOBS: tuple[Job, ...] = (
    steps.parse_listen_lines,
    steps.quarantine_rejected_lines,
    steps.dedup_staging,
    steps.upsert_user_dimension,
    steps.upsert_track_dimension,
    steps.insert_new_facts,
    steps.ingest_staged_delivery,
    repairs.repair_rejected_lines,
    track_details.extract_track_details,
    questions.top_users_by_listens,
    questions.users_listening_on_day,
    questions.first_song_per_user,
    questions.top_days_per_user,
    questions.rolling_active_users,
    questions.rolling_active_users_dense,
    charts.top_tracks,
    charts.weekly_artist_chart,
    charts.rising_artists,
    charts.top_artists_per_user,
    charts.next_track_transitions,
    audience.daily_listening_totals,
    audience.active_users_by_window,
    audience.active_user_changes,
    audience.weekly_retention_cohorts,
    audience.hour_of_week_activity,
    listeners.user_listening_summary,
    listeners.monthly_track_discovery,
    listeners.longest_listening_streaks,
    listeners.listening_sessions,
    raw_questions.raw_listens_load,
    raw_questions.raw_top_users,
    raw_questions.raw_users_on_day,
    raw_questions.raw_first_song_per_user,
    raw_questions.raw_top_days_per_user,
    raw_questions.raw_rolling_active_users,
    comparisons.crosscheck_user_counts,
    comparisons.crosscheck_first_songs,
    comparisons.crosscheck_active_users,
    stored.warehouse_integrity_audit,
    stored.track_spelling_fanout,
    stored.late_listens_per_load,
    stored.lookalike_user_ids,
    deliveries.ignored_track_renames,
    deliveries.repeated_listens_across_files,
    deliveries.json_field_profile,
    deliveries.preview_staged_delivery,
    monitors.daily_volume_alerts,
    monitors.sleepless_accounts,
    compaction.compact_fact_table,
    exports.export_listens_csv,
    exports.export_history_by_month,
    daily_counts.refresh_daily_user_counts,
    removals.rollback_loads,
    removals.erase_dormant_users,
    intake.stream_validate_lines,
    intake.stream_dedup_listens,
    intake.stream_resolve_keys,
    reports.stream_top_users,
    reports.stream_first_song_per_user,
    reports.stream_top_days_per_user,
    reports.stream_rolling_active_users,
    reports.stream_listening_sessions,
    counts.approx_rolling_active_users,
    counts.approx_listeners_per_artist,
    counts.approx_heavy_tracks,
    counts.approx_daily_listen_quantiles,
    mirror_accounts.approx_mirror_accounts,
    songs.song_identity_groups,
    artists.related_artists,
    artists.artist_flow_rank,
    artists.artist_communities,
    recommendations.recommend_tracks,
    forecasts.predict_active_next_week,
    forecasts.forecast_artist_plays,
    segments.segment_listeners_by_hour,
    track_vectors.similar_tracks_by_context,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
