SELECT record_key, window_start, avg_temperature,
       list_reduce(so_far, lambda smoothed, latest: 0.75 * smoothed + 0.25 * latest) AS smoothed
FROM (SELECT *, list(avg_temperature) OVER (PARTITION BY record_key ORDER BY window_start) AS so_far
      FROM all_windows)
