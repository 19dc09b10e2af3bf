SELECT reading_id, record_key, ts, temperature,
       median(temperature::DOUBLE) OVER slot AS usual_temperature,
       temperature - usual_temperature AS deviation
FROM logged WINDOW slot AS (PARTITION BY record_key, hour(ts))
QUALIFY count(*) OVER slot >= 5 AND abs(deviation) > 5
