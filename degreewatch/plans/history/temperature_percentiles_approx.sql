SELECT placement, ts::DATE AS reading_date, count(*) AS reading_count,
       quantile_disc(temperature, 0.05) AS p05, quantile_disc(temperature, 0.5) AS p50,
       quantile_disc(temperature, 0.95) AS p95
FROM logged LEFT JOIN sensors USING (record_key)
GROUP BY ALL
