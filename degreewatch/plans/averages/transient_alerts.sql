SELECT partition_id, record_key, window_start,
       min(record_offset) FILTER (avg_temperature > 23) AS first_alert_offset,
       count(*) FILTER (avg_temperature > 23) AS alert_revisions,
       max(avg_temperature) AS peak_avg, arg_max(avg_temperature, reading_count) AS final_avg
FROM revisions GROUP BY ALL
HAVING peak_avg > 23 AND final_avg <= 23
