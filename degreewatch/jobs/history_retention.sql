SELECT if(expired, 'daily', 'raw') AS tier, record_key,
       if(expired, date_trunc('day', ts), ts) AS period_start,
       if(expired, NULL, reading_id) AS reading_id,
       count(*) AS reading_count, count(temperature) AS temperature_count,
       sum(temperature)::BIGINT AS temperature_sum,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       count(humidity) AS humidity_count, sum(humidity)::BIGINT AS humidity_sum
FROM (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(ts)) AS ts),
             epoch_us(ts) < epoch_us(TIMESTAMP '2025-06-27') AS expired
      FROM reading_history)
GROUP BY ALL
