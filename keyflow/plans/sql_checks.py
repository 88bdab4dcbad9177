"""Reference SQL for the jobs whose result plain SQL can state.

The statements run on DuckDB over the same tables registered as views under
their table names; tests compare each job's result with its statement. They
live beside the job code as module constants; this module only collects them.
"""

from __future__ import annotations

from keyflow.plans import feed, messages, readings_table, reports, text_jobs


def reference_sql() -> dict[str, str]:
    return {
        "readings_at_most_filter": readings_table.READINGS_AT_MOST_SQL,
        "count_per_sensor": readings_table.COUNT_PER_SENSOR_SQL,
        "avg_temp_per_sensor": readings_table.AVG_TEMP_PER_SENSOR_SQL,
        "top_n_temp_per_sensor": readings_table.TOP2_TEMP_PER_SENSOR_SQL,
        "jump_alert_history": readings_table.JUMP_ALERT_HISTORY_SQL,
        "jump_alert_seeded": readings_table.JUMP_ALERT_SEEDED_SQL,
        "trailing_count_avg_history": readings_table.TRAILING_COUNT_AVG_HISTORY_SQL,
        "sensor_window_summary": readings_table.SENSOR_WINDOW_SUMMARY_SQL,
        "threshold_split_readings": readings_table.THRESHOLD_SPLIT_READINGS_SQL,
        "word_count_file_to_csv": text_jobs.WORD_COUNT_SQL,
        "word_count_line_stream": text_jobs.WORD_COUNT_NON_EMPTY_SQL,
        "word_count_running_history": text_jobs.RUNNING_WORD_COUNT_SQL,
        "top_words_per_file": text_jobs.TOP_WORDS_PER_FILE_SQL,
        "sensor_count_retract_stream": readings_table.COUNT_RETRACT_LOG_SQL,
        "readings_to_csv_files": readings_table.READINGS_CSV_COPY_SQL,
        "sensor_count_db_upsert": readings_table.SENSOR_COUNT_TABLE_SQL,
        "sensor_count_index_upsert": readings_table.SENSOR_COUNT_DOCUMENTS_SQL,
        "person_message_decode": messages.PERSON_MESSAGE_DECODE_SQL,
        "person_messages_to_search_index": messages.PERSON_INDEX_DOCUMENTS_SQL,
        "person_index_upsert": messages.LATEST_PERSON_DOCUMENTS_SQL,
        "sensor_daily_report": reports.SENSOR_DAILY_REPORT_SQL,
        "late_window_backfill": reports.LATE_WINDOW_BACKFILL_SQL,
        "startup_daily_active_devices_exact": reports.DAILY_ACTIVE_DEVICES_SQL,
        "startup_retention": reports.STARTUP_RETENTION_SQL,
        "sensor_fleet_changes": reports.SENSOR_FLEET_CHANGES_SQL,
        "word_pair_counts": text_jobs.WORD_PAIR_COUNTS_SQL,
        **feed.reference_sql(),
    }
