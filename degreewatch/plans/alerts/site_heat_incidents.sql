WITH site_minutes AS (
    SELECT site_id, window_start, window_end,
           list(record_key) AS keys, max(avg_temperature) AS peak,
           window_start IS DISTINCT FROM
           lag(window_end) OVER (PARTITION BY site_id ORDER BY window_start) AS begins
    FROM all_windows JOIN sensors USING (record_key)
    WHERE is_alert AND site_id IS NOT NULL
    GROUP BY site_id, window_start, window_end HAVING count(*) >= 2
)
SELECT site_id, min(window_start) AS incident_start, max(window_end) AS incident_end,
       max(len(keys)) AS peak_keys, len(list_distinct(flatten(list(keys)))) AS involved_keys,
       max(peak) AS peak_avg
FROM (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY site_id ORDER BY window_start) AS incident
      FROM site_minutes)
GROUP BY site_id, incident
