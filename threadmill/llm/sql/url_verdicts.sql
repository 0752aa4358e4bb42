WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), by_content AS (
    SELECT *, CASE
        WHEN regexp_matches(host, 'casino|-bets\.|-pills\.|porn|(^|\.)(adult|spam|ads)-')
            THEN 'unwanted host'
        WHEN regexp_matches(path, '\.(apk|exe|iso|torrent|zip)$') THEN 'download'
    END AS objection
    FROM parts
)
SELECT page_id, host, path, rule_host || rule_path AS rule,
       coalesce(verdict, if(objection IS NULL, 'allow', 'block')) AS verdict,
       coalesce(rule, objection) AS decided_by
FROM by_content
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
