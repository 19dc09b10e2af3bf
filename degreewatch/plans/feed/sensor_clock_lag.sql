WITH arrivals AS (
    SELECT DISTINCT partition_id, record_offset >> 17 AS block, record_offset, record_key,
                    epoch_us(ts) AS micros, is_late
    FROM timed
), run_ends AS (
    FROM arrivals
    QUALIFY record_key IS DISTINCT FROM
            lead(record_key) OVER (PARTITION BY partition_id, block ORDER BY record_offset)
), bounds AS (
    SELECT partition_id, block, record_offset AS run_end,
           if(count(*) OVER earlier = 7, quantile_disc(micros, 0.5) OVER earlier, NULL) AS earliest,
           if(count(*) OVER later = 7, quantile_disc(micros, 0.5) OVER later, NULL) AS latest
    FROM run_ends
    WINDOW runs AS (PARTITION BY partition_id, block ORDER BY record_offset),
           earlier AS (runs ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           later AS (runs ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
)
SELECT record_key, count(*) AS reading_count, count(*) FILTER (is_late) AS late_count,
       median(lag_seconds) AS usual_lag_seconds, min(lag_seconds) AS least_lag_seconds,
       max(lag_seconds) AS worst_lag_seconds,
       CASE WHEN usual_lag_seconds > 30 THEN 'slow clock'
            WHEN usual_lag_seconds < -30 THEN 'fast clock'
            WHEN least_lag_seconds < -120 THEN 'clock leap'
            WHEN worst_lag_seconds > 120 THEN 'backlog'
            ELSE 'punctual' END AS diagnosis
FROM (SELECT a.*, (least(greatest(micros, earliest), latest) - micros) // 1000000 AS lag_seconds
      FROM arrivals a ASOF JOIN bounds b
        ON a.partition_id = b.partition_id AND a.block = b.block AND record_offset <= run_end)
GROUP BY record_key
