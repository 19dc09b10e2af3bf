SELECT record_key, min(ts) AS run_start, max(ts) AS run_end, temperature, humidity,
       count(*) AS reading_count
FROM (SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY ts, temperature, humidity)
                - row_number() OVER (PARTITION BY record_key, temperature, humidity ORDER BY ts)
                AS run
      FROM (SELECT DISTINCT record_key, ts, temperature, humidity FROM readings))
GROUP BY record_key, temperature, humidity, run
HAVING reading_count >= 10 AND run_end >= run_start + INTERVAL 10 MINUTE
