WITH first_faults AS (
    SELECT payload, name AS field_name,
           CASE WHEN name NOT IN ('temperature', 'humidity') THEN 'unknown field'
                WHEN type IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
                WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?')
                     THEN 'out of range'
                ELSE 'non-numeric string' END AS fault
    FROM member_values
    WHERE name NOT IN ('temperature', 'humidity') OR text IS NOT NULL AND number IS NULL
    QUALIFY row_number() OVER (PARTITION BY payload ORDER BY id) = 1
)
SELECT coalesce(fault, reason) AS problem, field_name, count(*) AS record_count,
       count(DISTINCT record_key) AS key_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM decoded LEFT JOIN first_faults USING (payload)
WHERE reason IS NOT NULL
GROUP BY ALL
