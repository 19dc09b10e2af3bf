SELECT record_key, ts, temperature, humidity FROM readings
QUALIFY row_number() OVER (PARTITION BY record_key
                           ORDER BY ts DESC, partition_id DESC, record_offset DESC) = 1
