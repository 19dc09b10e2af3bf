SELECT record_key, count(hour_mean) AS covered_hours, sum(errors)::BIGINT AS error_code_count,
       avg(hour_mean) AS mean_temperature,
       -10000 / ln(nullif(avg(rate), 0)) - 273.15 AS kinetic_temperature
FROM (SELECT record_key, count(temperature) - count(measured) AS errors, avg(measured) AS hour_mean,
             avg(if(measured < -273, 0, exp(-10000 / (measured + 273.15::DOUBLE)))) AS rate
      FROM (SELECT *, nullif(nullif(temperature, 85), -127) AS measured FROM history)
      GROUP BY record_key, date_trunc('hour', ts))
GROUP BY record_key
