WITH d AS (SELECT DISTINCT * FROM article_files),
r AS (
  SELECT *, coalesce(CASE WHEN content IS NULL THEN 'unreadable'
            WHEN length IS NULL OR octet_length(content) <> length THEN 'truncated'
            WHEN try(decode(content)) IS NULL THEN 'invalid_utf8' END,
         CASE WHEN octet_length(content) = 0 THEN 'empty' END,
         CASE WHEN TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([0-9]+)_', 1) AS INTEGER) IS NULL THEN 'no_label' END) AS reason,
         (modified, ingested) = max((modified, ingested)) OVER (PARTITION BY path) AS current
  FROM d
)
SELECT path, timezone('UTC', modified) AS modified, timezone('UTC', ingested) AS ingested, octet_length(content)::BIGINT AS bytes,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason, current
FROM r
