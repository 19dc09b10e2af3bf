SELECT record_key, window_start, count(*) FILTER (NOT is_late) AS live_count,
       count(*) FILTER (is_late) AS late_count,
       (sum(temperature) FILTER (NOT is_late) // nullif(live_count, 0))::DOUBLE AS live_avg,
       (sum(temperature) // count(*))::DOUBLE AS full_avg,
       CASE WHEN full_avg > 23 AND coalesce(live_avg, 0) <= 23 THEN 'missed_alert'
            WHEN live_avg > 23 AND full_avg <= 23 THEN 'false_alert'
            ELSE 'same' END AS outcome
FROM timed GROUP BY record_key, window_start HAVING late_count > 0
