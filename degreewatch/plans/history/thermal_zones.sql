WITH RECURSIVE series AS (SELECT * FROM hourly JOIN sensors USING (record_key)),
links AS (
    SELECT a.record_key, b.record_key AS partner
    FROM series AS a JOIN series AS b USING (site_id, hour_start)
    GROUP BY ALL
    HAVING count(*) >= 24 AND corr(a.temperature, b.temperature) > 0.8 + 1e-12
       AND min(a.temperature) < max(a.temperature) AND min(b.temperature) < max(b.temperature)
),
reach AS (
    SELECT record_key, record_key AS reached FROM sensors
    UNION
    SELECT reach.record_key, partner FROM reach JOIN links ON links.record_key = reached
)
SELECT record_key, site_id, min(reached) AS zone_key, count(*) AS zone_size
FROM sensors JOIN reach USING (record_key)
GROUP BY ALL
