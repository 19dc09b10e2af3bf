SELECT model, firmware, sum(n)::BIGINT AS record_count,
       coalesce(sum(n) FILTER (reason IS NOT NULL), 0)::BIGINT AS rejected_count,
       rejected_count / record_count AS reject_share,
       first(reason ORDER BY n DESC, reason) FILTER (reason IS NOT NULL) AS top_reason
FROM (SELECT model, firmware, reason, count(*) AS n
      FROM decoded LEFT JOIN sensors USING (record_key) GROUP BY ALL)
GROUP BY model, firmware
