SELECT partition_id, count(*) AS row_count, count(reason) AS rejected_rows,
       count(*) FILTER (reason IS NULL AND record_key IS NULL) AS keyless_rows,
       count(*) FILTER (is_late) AS late_rows, count(*) FILTER (NOT is_late) AS counted_rows,
       count(*) - count(DISTINCT record_offset) AS repeated_rows,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM (SELECT * FROM timed
      UNION ALL BY NAME
      SELECT * FROM decoded WHERE reason IS NOT NULL OR record_key IS NULL)
GROUP BY partition_id
