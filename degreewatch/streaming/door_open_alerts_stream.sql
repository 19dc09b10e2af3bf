WITH hot AS (
    SELECT record_key, date_trunc('minute', ts) AS window_start,
           (sum(temperature) // count(*))::DOUBLE AS avg_temperature
    FROM topic_records JOIN payloads USING (payload)
    WHERE reason IS NULL AND record_key IS NOT NULL
    GROUP BY ALL HAVING avg_temperature > 23
), openings AS (
    SELECT DISTINCT text AS door, make_timestamp(epoch_us(ts)) AS opened_at
    FROM wire_records JOIN utf8_texts ON bytes = key_bytes
    WHERE topic = 'door-contacts' AND payload_bytes = encode('{"open":true}')
)
SELECT hot.*, count(opened_at) AS opening_count, max(opened_at) AS last_opened_at
FROM hot LEFT JOIN openings ON door = record_key
     AND opened_at >= window_start - INTERVAL 5 MINUTE AND opened_at < window_start + INTERVAL 1 MINUTE
GROUP BY ALL
