"""The runnable jobs, by name: each a function of (spark, data_dir)."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import (fetch, forecast, forecast_history, markov, names, nps, replication, sessions,
                    sheets, streams, summary, users, warehouse)

Job = Callable[[SparkSession, str], DataFrame]

#: Every job that reads its inputs from a folder of <table>.parquet files.
JOBS: dict[str, Job] = {
    # daily NPS summary loads and audits
    "nps_daily_upsert": nps.nps_daily_upsert,
    "nps_daily_checked": nps.publish_daily_checked,
    "nps_daily_upsert_range": nps.nps_daily_upsert_range,
    "nps_gate_report": nps.nps_gate_report,
    "nps_summary_drift": nps.nps_summary_drift,
    "nps_summary_replaced_rows": nps.nps_summary_replaced_rows,
    "summary_from_spec": summary.summary_from_spec,
    # NPS reports
    "nps_daily_breakdown": nps.nps_daily_breakdown,
    "nps_monthly_breakdown": nps.nps_monthly_breakdown,
    "nps_daily_margin": nps.nps_daily_margin,
    "nps_rolling_7day": nps.nps_rolling_7day,
    "nps_score_histogram_daily": nps.nps_score_histogram_daily,
    "nps_invalid_responses": nps.nps_invalid_responses,
    "nps_current_responses": nps.nps_current_responses,
    "nps_user_level": nps.nps_user_level,
    "nps_top_respondents": nps.nps_top_respondents,
    "approx_daily_respondents": nps.approx_daily_respondents,
    "nps_by_touch_channel": sessions.nps_by_touch_channel,
    "nps_by_tenure": sessions.nps_by_tenure,
    "nps_answer_session": sessions.nps_answer_session,
    # replication
    "nps_source_extract": replication.nps_source_extract,
    "nps_csv_roundtrip": replication.nps_csv_roundtrip,
    "nps_replicate_upsert": replication.nps_replicate_upsert,
    "nps_replicate_diff": replication.nps_replicate_diff,
    # sessions and channels
    "channel_summary_rebuild": sessions.channel_summary_rebuild,
    "channel_touch_users": sessions.channel_touch_users,
    "user_channel_paths": sessions.user_channel_paths,
    "user_channel_path_chunks": sessions.user_channel_path_chunks,
    "channel_transitions": sessions.channel_transitions,
    "channel_linear_credit": sessions.channel_linear_credit,
    "channel_position_credit": sessions.channel_position_credit,
    "channel_markov_removal_effect": markov.channel_markov_removal_effect,
    "channel_sessions_daily": sessions.channel_sessions_daily,
    "channel_top3_monthly": sessions.channel_top3_monthly,
    "daily_active_users": sessions.daily_active_users,
    "new_users_by_first_channel_monthly": sessions.new_users_by_first_channel_monthly,
    "sessions_clean": sessions.sessions_clean,
    "sessions_missing_timestamp": sessions.sessions_missing_timestamp,
    "session_timestamp_conflicts": sessions.session_timestamp_conflicts,
    "session_channel_conflicts": sessions.session_channel_conflicts,
    "channel_label_cleanup": sessions.channel_label_cleanup,
    "channel_clean_touch_users": sessions.channel_clean_touch_users,
    "approx_users_per_channel": sessions.approx_users_per_channel,
    "sessions_per_user_quantiles": sessions.sessions_per_user_quantiles,
    # forecasts
    "forecast_full_refresh": forecast.forecast_full_refresh,
    "forecast_incremental_merge": forecast.forecast_incremental_merge,
    "forecast_rows_parse": forecast.forecast_rows_parse,
    "forecast_local_days": forecast.forecast_local_days,
    "forecast_payload_quarantine": forecast.forecast_payload_quarantine,
    "forecast_target_dedup": forecast.forecast_target_dedup,
    "forecast_revisions": forecast.forecast_revisions,
    "forecast_lead_time_error": forecast.forecast_lead_time_error,
    "forecast_late_arrivals": forecast.forecast_late_arrivals,
    "forecast_location_coverage": forecast.forecast_location_coverage,
    "forecast_monthly_location_stats": forecast.forecast_monthly_location_stats,
    "forecast_extreme_days": forecast.forecast_extreme_days,
    "forecast_unknown_locations": forecast.forecast_unknown_locations,
    "forecast_fetch_health": forecast.forecast_fetch_health,
    "forecast_fetch_outages": forecast_history.forecast_fetch_outages,
    "forecast_version_history": forecast_history.forecast_version_history,
    # name lists
    "name_gender_refresh": names.name_gender_refresh,
    "name_lines_parse": names.name_lines_parse,
    "name_gender_rejected_files": names.name_gender_rejected_files,
    "name_gender_conflicts": names.name_gender_conflicts,
    "gender_from_name_model": names.gender_from_name_model,
    # spreadsheets
    "sheet_tab_load": sheets.sheet_tab_load,
    "sheet_tab_rejects": sheets.sheet_tab_rejects,
    "sheet_column_types": sheets.sheet_column_types,
    "sheet_csv_export": sheets.sheet_csv_export,
    # streams over a landing folder
    "forecast_stream_merge": streams.forecast_stream_merge,
    "nps_replicate_stream": streams.nps_replicate_stream,
    "nps_daily_stream": streams.nps_daily_stream,
    "channel_summary_stream": streams.channel_summary_stream,
    # users
    "user_retention_monthly": users.user_retention_monthly,
    "user_growth_monthly": users.user_growth_monthly,
    "user_summary_rebuild": users.user_summary_rebuild,
    "nps_weighted_monthly": users.nps_weighted_monthly,
    # all daily loads of the warehouse
    "warehouse_daily_run": warehouse.warehouse_daily_run,
    # fetching
    "fetch_payloads": fetch.fetch_payloads,
}
