SELECT record_key, window_start,
       count(*) AS reading_count, count(*) FILTER (is_blank) AS blank_count,
       (sum(temperature) // count(*))::DOUBLE AS avg_temperature,
       trunc(avg(temperature) FILTER (NOT is_blank)) AS measured_avg
FROM readings GROUP BY ALL
HAVING avg_temperature <= 23 AND measured_avg > 23
