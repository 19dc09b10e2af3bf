WITH RECURSIVE clipping AS (
    SELECT record_key, count(*) AS readings, 0 AS clips, list(temperature::HUGEINT) AS kept
    FROM logged GROUP BY record_key
    UNION ALL
    SELECT record_key, readings, clips + 1, survivors
    FROM (SELECT *, [x FOR x IN kept
                     IF (n * x - total) * (n * x - total) <= 9 * (n * squares - total * total)]
                    AS survivors
          FROM (SELECT *, len(kept) AS n, list_sum(kept) AS total,
                       list_sum([x * x FOR x IN kept]) AS squares
                FROM clipping))
    WHERE len(survivors) < n
)
SELECT record_key, len(kept) AS kept_count, readings - len(kept) AS removed_count, clips AS rounds,
       list_avg(kept) AS baseline, list_stddev_pop(kept) AS spread
FROM clipping QUALIFY clips = max(clips) OVER (PARTITION BY record_key)
