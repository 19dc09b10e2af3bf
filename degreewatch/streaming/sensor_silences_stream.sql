SELECT record_key, ts AS silent_from,
       lead(ts) OVER (PARTITION BY record_key ORDER BY ts) AS silent_until
FROM records WHERE record_key IS NOT NULL
QUALIFY coalesce(silent_until, max(ts) OVER ()) > ts + INTERVAL 5 MINUTE
