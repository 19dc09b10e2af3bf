SELECT record_key, sum(hours) AS covered_hours,
       coalesce(sum(hours) FILTER (temperature > 23), 0) AS hot_hours,
       coalesce(sum(hours * (temperature::DOUBLE - 23)) FILTER (temperature > 23), 0)
           AS degree_hours
FROM (SELECT record_key, max(temperature) AS temperature,
             least(epoch_us(lead(ts, 1, ts) OVER (PARTITION BY record_key ORDER BY ts))
                   - epoch_us(ts), 7200e6) / 3600e6 AS hours
      FROM logged GROUP BY record_key, ts)
GROUP BY record_key
