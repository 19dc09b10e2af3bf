SELECT record_key, window_start, count(*) AS partition_count,
       min(total // n)::DOUBLE AS lowest_avg, max(total // n)::DOUBLE AS highest_avg,
       (sum(total) // sum(n))::DOUBLE AS avg_temperature,
       highest_avg > 23 AND lowest_avg <= 23 AS alert_disputed
FROM (SELECT record_key, window_start, partition_id, sum(temperature) AS total, count(*) AS n
      FROM readings GROUP BY ALL)
GROUP BY record_key, window_start HAVING count(*) > 1
