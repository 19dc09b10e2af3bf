WITH marked AS (
    SELECT *, window_start IS DISTINCT FROM
              lag(window_end) OVER (PARTITION BY record_key ORDER BY window_start) AS begins
    FROM all_windows WHERE is_alert
)
SELECT record_key, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(*) AS hot_minutes, max(avg_temperature) AS peak_avg
FROM (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY record_key ORDER BY window_start) AS episode
      FROM marked)
GROUP BY record_key, episode
