SELECT window_start, window_end, count(*) AS reading_count,
       (sum(temperature) // count(*))::DOUBLE AS avg_temperature, avg_temperature > 23 AS is_alert
FROM decoded WHERE reason IS NULL
GROUP BY window_start, window_end
