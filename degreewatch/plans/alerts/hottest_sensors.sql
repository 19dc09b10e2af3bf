SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY degree_minutes DESC, record_key)::INTEGER
           AS place,
       record_key, hot_minutes, degree_minutes
FROM (SELECT date_trunc('hour', window_start) AS hour_start, record_key, count(*) AS hot_minutes,
             sum(avg_temperature - 23)::BIGINT AS degree_minutes
      FROM all_windows WHERE is_alert GROUP BY ALL)
QUALIFY place <= 10
