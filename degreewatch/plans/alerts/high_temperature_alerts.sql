SELECT record_key, window_start, window_end, avg_temperature,
       format('[{}@{}/{}] => {}', record_key, epoch_ms(window_start), epoch_ms(window_end),
              avg_text) AS trace,
       '--> !!! HIGH TEMPERATURE !!! -- Average temperature is ' || avg_text || ', higher than 23°'
           AS message
FROM (SELECT *, CASE WHEN avg_temperature < 1e7 THEN printf('%.1f', avg_temperature)
                     ELSE regexp_replace(printf('%.9e', avg_temperature), '(\.\d+?)0*e\+0', '\1E')
                END AS avg_text
      FROM all_windows WHERE is_alert)
