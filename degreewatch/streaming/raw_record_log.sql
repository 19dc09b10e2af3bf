SELECT partition_id, record_offset,
       coalesce(record_key, 'null') || ' => ' || coalesce(payload, 'null') AS line
FROM records
