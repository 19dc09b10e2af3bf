WITH candidates AS (SELECT unnest(range(18, 31))::INTEGER AS threshold),
flagged AS (
    SELECT threshold, record_key,
           window_start IS DISTINCT FROM
           lag(window_end) OVER (PARTITION BY threshold, record_key ORDER BY window_start) AS begins
    FROM (SELECT *, unnest(range(18, 31)) AS threshold FROM all_windows)
    WHERE avg_temperature > threshold
)
SELECT threshold, count(record_key) AS alert_windows, count(DISTINCT record_key) AS alerting_keys,
       count(*) FILTER (begins) AS episodes
FROM candidates LEFT JOIN flagged USING (threshold)
GROUP BY threshold
