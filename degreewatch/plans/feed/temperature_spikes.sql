SELECT *, lag(temperature) OVER in_time AS previous_temperature,
       lead(temperature) OVER in_time AS next_temperature
FROM (SELECT DISTINCT record_key, ts, temperature FROM readings)
WINDOW in_time AS (PARTITION BY record_key ORDER BY ts, temperature)
QUALIFY (temperature::BIGINT - previous_temperature > 10
         AND temperature::BIGINT - next_temperature > 10)
     OR (previous_temperature::BIGINT - temperature > 10
         AND next_temperature::BIGINT - temperature > 10)
