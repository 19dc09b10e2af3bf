WITH sent AS (
    SELECT 'feed' AS source, * FROM records
    UNION BY NAME
    SELECT 'broker' AS source, * FROM topic_records
), measured AS (
    SELECT source, partition_id, record_offset AS source_id, record_key, ts, temperature, humidity
    FROM sent JOIN payloads USING (payload) WHERE reason IS NULL
    UNION
    SELECT 'logger', NULL, reading_id, record_key, make_timestamp(epoch_us(ts)), temperature, humidity
    FROM reading_history
)
SELECT source, partition_id, source_id, record_key, site_id, ts, ts::DATE AS reading_date,
       temperature, humidity
FROM measured LEFT JOIN sensors USING (record_key)
