WITH rules (verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), forms AS (
    SELECT page_id, true AS as_written, host, path FROM addresses
    UNION ALL
    SELECT page_id, false, regexp_replace(host, '^.*@|\.?(:\d*)?$', '', 'g'),
           coalesce(nullif(path, ''), '/')
    FROM addresses
), best AS (
    SELECT DISTINCT ON (page_id) page_id, verdict,
           CASE WHEN as_written THEN rules.host || rules.path END AS rule
    FROM forms JOIN rules
      ON ends_with('.' || forms.host, '.' || rules.host) AND starts_with(forms.path, rules.path)
    ORDER BY page_id, as_written DESC, length(rules.host || rules.path) DESC
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN best USING (page_id)
