WITH seen AS (
    SELECT record_key, count(*) AS n, max(ts) AS last_ts
    FROM records WHERE record_key IS NOT NULL GROUP BY record_key
)
SELECT coalesce(seen.record_key, sensors.record_key) AS record_key,
       CASE WHEN seen.record_key IS NULL THEN 'silent'
            WHEN sensors.record_key IS NULL THEN 'unregistered'
            ELSE 'reporting' END AS status,
       coalesce(n, 0) AS record_count, last_ts,
       (SELECT min(known.record_key) FROM sensors AS known
        WHERE sensors.record_key IS NULL
          AND lower(trim(known.record_key, ' ')) = lower(trim(seen.record_key, ' '))) AS likely_key
FROM seen FULL JOIN sensors ON seen.record_key = sensors.record_key
