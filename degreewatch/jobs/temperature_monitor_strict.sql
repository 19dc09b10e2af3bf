WITH stops AS (
    SELECT partition_id, min(record_offset) AS stop_offset, arg_min(reason, record_offset) AS reason
    FROM decoded WHERE reason IS NOT NULL GROUP BY partition_id
),
events AS (
    SELECT partition_id, record_offset, false AS is_alert FROM records
    UNION ALL
    SELECT partition_id, record_offset, true FROM revisions WHERE avg_temperature > 23
)
SELECT partition_id, stop_offset, reason,
       count(*) FILTER (processed AND NOT is_alert) AS processed_rows,
       count(*) FILTER (NOT processed AND NOT is_alert) AS blocked_rows,
       count(*) FILTER (processed AND is_alert) AS alert_revisions
FROM (SELECT *, coalesce(record_offset < stop_offset, true) AS processed
      FROM events LEFT JOIN stops USING (partition_id))
GROUP BY ALL
