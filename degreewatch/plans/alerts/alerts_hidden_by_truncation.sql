SELECT record_key, window_start, temperature_sum, reading_count,
       temperature_sum / reading_count AS mean_temperature
FROM all_windows WHERE mean_temperature > 23 AND mean_temperature < 24
