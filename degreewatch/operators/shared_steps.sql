-- The steps that the SQL statements of the queries share, in DuckDB's dialect and with the default
-- rules. They state the meaning in the plainest way, with no regard for scale.

-- Bytes are cut into UTF-8 sequences or their longest valid beginnings, each decoded on its own.
WITH utf8_texts AS (
    SELECT bytes, coalesce(array_to_string([
               coalesce(try(decode(unhex(sequence))), chr(65533))
               FOR sequence IN regexp_extract_all(hex(bytes),
                   '(C[2-9A-F]|D.)[89AB].|(E0[AB].|ED[89].|E[1-9A-CEF][89AB].)([89AB].)?'
                   || '|(F0[9AB].|F[123][89AB].|F48.)([89AB].){0,2}|..')], ''), '') AS text
    FROM (SELECT key_bytes AS bytes FROM wire_records UNION SELECT payload_bytes FROM wire_records)
    WHERE bytes IS NOT NULL
),
topic_records AS (
    SELECT keys.text AS record_key, bodies.text AS payload, make_timestamp(epoch_us(ts)) AS ts,
           partition_id, record_offset
    FROM wire_records
    LEFT JOIN utf8_texts AS keys ON keys.bytes = key_bytes
    LEFT JOIN utf8_texts AS bodies ON bodies.bytes = payload_bytes
    WHERE topic = 'temperatures'
),
all_payloads AS (
    SELECT payload FROM sensor_records
    UNION SELECT payload FROM payload_fixes
    UNION SELECT payload FROM topic_records
),
-- A strict JSON object. Its values may nest one level deep, which covers the payloads met so far.
leading_objects AS (
    SELECT payload, nullif(regexp_extract(payload,
               ('^GAP\{(NAME:VALUE(,NAME:VALUE)*|GAP)\}')
               .replace('VALUE', '(SCALAR|GAP\[(SCALAR(,SCALAR)*|GAP)\]GAP|FLAT_OBJECT)')
               .replace('FLAT_OBJECT', 'GAP\{(NAME:SCALAR(,NAME:SCALAR)*|GAP)\}GAP')
               .replace('SCALAR', 'GAP(null|true|false|NUMBER|STRING)GAP')
               .replace('NAME', 'GAP(STRING)GAP')
               .replace('STRING', '"([^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[[:xdigit:]]{4})*"')
               .replace('NUMBER', '-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?')
               .replace('GAP', '[ \t\r\n]*')), '') AS object
    FROM all_payloads
),
members AS (
    SELECT payload, member.key AS name, member.value ->> '$' AS text, member.type, member.id
    FROM leading_objects, json_each(object) AS member
),
member_values AS (
    SELECT *, CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?')
                   THEN try_cast(trunc(text::DOUBLE) AS INTEGER) END AS number
    FROM members
),
payloads AS (
    SELECT payload,
           CASE WHEN trim(coalesce(payload, ''), E' \t\r\n') = '' THEN 'empty payload'
                WHEN object IS NULL THEN 'not a JSON object'
                WHEN bool_or(name NOT IN ('temperature', 'humidity')) THEN 'unknown field'
                WHEN bool_or(text IS NOT NULL AND number IS NULL) THEN 'bad value' END AS reason,
           coalesce(arg_max_null(number, id) FILTER (name = 'temperature'), 0) AS temperature,
           coalesce(arg_max_null(number, id) FILTER (name = 'humidity'), 0) AS humidity,
           arg_max_null(text, id) FILTER (name = 'temperature') IS NULL AS is_blank
    FROM leading_objects LEFT JOIN member_values USING (payload)
    GROUP BY payload, object
),
records AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM sensor_records
),
decoded AS (
    SELECT records.*, payloads.* EXCLUDE (payload),
           date_trunc('minute', ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end
    FROM records JOIN payloads ON records.payload IS NOT DISTINCT FROM payloads.payload
),
readings AS (
    SELECT * FROM decoded WHERE reason IS NULL AND record_key IS NOT NULL
),
timed AS (
    SELECT *, coalesce(window_end + INTERVAL 1 MINUTE <= stream_time, false) AS is_late
    FROM (SELECT *, max(ts) OVER (PARTITION BY partition_id ORDER BY record_offset
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
          FROM readings)
),
all_windows AS (
    SELECT record_key, window_start, window_end,
           sum(temperature)::BIGINT AS temperature_sum, count(*) AS reading_count,
           (temperature_sum // reading_count)::DOUBLE AS avg_temperature,
           avg_temperature > 23 AS is_alert
    FROM readings GROUP BY record_key, window_start, window_end
),
live_windows AS (
    SELECT record_key, window_start, window_end,
           sum(temperature)::BIGINT AS temperature_sum, count(*) AS reading_count,
           (temperature_sum // reading_count)::DOUBLE AS avg_temperature,
           avg_temperature > 23 AS is_alert
    FROM timed WHERE NOT is_late GROUP BY record_key, window_start, window_end
),
revisions AS (
    SELECT *, (temperature_sum // reading_count)::DOUBLE AS avg_temperature,
           CASE WHEN abs(avg_temperature) < 1e7 THEN printf('%.1f', avg_temperature)
                ELSE regexp_replace(printf('%.9e', avg_temperature), '(\.\d+?)0*e\+0', '\1E')
           END AS avg_text
    FROM (SELECT partition_id, record_key, window_start, window_end, record_offset,
                 (sum(temperature) OVER so_far)::BIGINT AS temperature_sum,
                 count(*) OVER so_far AS reading_count
          FROM timed WHERE NOT is_late
          WINDOW so_far AS (PARTITION BY partition_id, record_key, window_start
                            ORDER BY record_offset ROWS UNBOUNDED PRECEDING))
),
last_saves AS (
    SELECT record_key, make_timestamp(epoch_us(window_start)) AS window_start,
           temperature_sum::BIGINT AS temperature_sum, reading_count::BIGINT AS reading_count
    FROM (SELECT * FROM saved_totals
          QUALIFY row_number() OVER (PARTITION BY record_key, window_start
                                     ORDER BY save_id DESC) = 1)
    WHERE temperature_sum IS NOT NULL AND reading_count IS NOT NULL
),
history AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM reading_history WHERE record_key IS NOT NULL
),
logged AS (
    SELECT * FROM history WHERE temperature IS NOT NULL
),
hourly AS (
    SELECT record_key, date_trunc('hour', ts) AS hour_start, avg(temperature) AS temperature
    FROM logged GROUP BY ALL
)
