SELECT record_key, window_start, total AS temperature_sum, n AS reading_count,
       coalesce(total // nullif(n, 0), 0)::DOUBLE AS avg_temperature,
       avg_temperature > 23 AS is_alert, origin
FROM (SELECT record_key, window_start, sum(temperature_sum)::BIGINT AS total,
             sum(reading_count)::BIGINT AS n,
             CASE WHEN count(*) = 2 THEN 'both' ELSE min(source) END AS origin
      FROM (SELECT *, 'saved' AS source FROM last_saves
            UNION ALL BY NAME
            SELECT *, 'new' AS source FROM all_windows)
      GROUP BY record_key, window_start)
