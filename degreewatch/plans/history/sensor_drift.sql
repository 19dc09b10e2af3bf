WITH levels AS (
    SELECT record_key, site_id, ts::DATE AS day, median(temperature::DOUBLE) AS level
    FROM logged JOIN sensors USING (record_key) WHERE site_id IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 6
),
biases AS (
    SELECT *, level - median(level) OVER site_day AS bias
    FROM levels WINDOW site_day AS (PARTITION BY site_id, day)
    QUALIFY count(*) OVER site_day >= 3
)
SELECT record_key, site_id, count(*) AS day_count, arg_min(bias, day) AS first_bias,
       arg_max(bias, day) AS last_bias, last_bias - first_bias AS drift
FROM biases GROUP BY record_key, site_id HAVING count(*) >= 2
