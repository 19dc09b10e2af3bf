SELECT window_start, count(*) AS record_count,
       count(*) FILTER (reason = 'empty payload') AS empty_count,
       count(*) FILTER (reason = 'not a JSON object') AS not_object_count,
       count(*) FILTER (reason = 'unknown field') AS unknown_field_count,
       count(*) FILTER (reason = 'bad value') AS bad_value_count,
       count(reason) / count(*) AS reject_share
FROM decoded GROUP BY window_start
