WITH candidates AS (SELECT unnest([0, 30, 60, 120, 300, 900]) AS grace_seconds),
judged AS (
    SELECT *, coalesce(window_end + to_seconds(grace_seconds) <= stream_time, false) AS dropped
    FROM (SELECT *, unnest([0, 30, 60, 120, 300, 900]) AS grace_seconds FROM timed)
),
outcomes AS (
    SELECT grace_seconds, count(*) FILTER (dropped) AS late,
           coalesce(avg(temperature) FILTER (NOT dropped) >= 24, false) AS live_alert,
           avg(temperature) >= 24 AS full_alert
    FROM judged GROUP BY grace_seconds, record_key, window_start
)
SELECT grace_seconds, coalesce(sum(late), 0)::BIGINT AS late_count,
       count(*) FILTER (live_alert) AS alert_windows,
       count(*) FILTER (live_alert AND NOT full_alert) AS false_alerts,
       count(*) FILTER (full_alert AND NOT live_alert) AS missed_alerts
FROM candidates LEFT JOIN outcomes USING (grace_seconds)
GROUP BY grace_seconds
