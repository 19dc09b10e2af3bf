"""Output table schemas shared by several jobs."""

QUARANTINE_SCHEMA = (
    "partition_id BIGINT, record_offset BIGINT, record_key STRING, ts TIMESTAMP, payload STRING,"
    " reason STRING"
)
AVERAGE_SCHEMA = (
    "record_key STRING, window_start TIMESTAMP, window_end TIMESTAMP, temperature_sum BIGINT,"
    " reading_count BIGINT, avg_temperature DOUBLE, is_alert BOOLEAN"
)
ALERT_SCHEMA = (
    "record_key STRING, window_start TIMESTAMP, window_end TIMESTAMP, reading_count BIGINT,"
    " avg_temperature DOUBLE"
)
