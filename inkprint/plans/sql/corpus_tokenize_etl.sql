WITH cur AS (
  SELECT * FROM article_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified DESC, ingested DESC) = 1
),
judged AS (
  SELECT path, string_split(path, '/')[-2] AS split, TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([0-9]+)_', 1) AS INTEGER) AS label, CASE WHEN content IS NULL THEN 'unreadable'
            WHEN length IS NULL OR octet_length(content) <> length THEN 'truncated'
            WHEN try(decode(content)) IS NULL THEN 'invalid_utf8' END AS reason,
         regexp_replace(try(decode(content)), '^\x{FEFF}', '') AS text
  FROM cur
)
SELECT path, split, label, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN list_filter(regexp_extract_all(lower(text), '\.{3}|[#№]?(?:\d+(?:[.,]\d+)+|[\p{L}\p{N}]+)(?:[''’ʼ—–-](?:\d+(?:[.,]\d+)+|[\p{L}\p{N}]+))*%?'), lambda x: length(x) > 1) END AS tokens
FROM judged
