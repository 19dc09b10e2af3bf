SELECT partition_id, record_offset, record_key, ts, temperature,
       'Temperature = ' || temperature || ' - Humidity = ' || humidity AS line
FROM decoded WHERE reason IS NULL
