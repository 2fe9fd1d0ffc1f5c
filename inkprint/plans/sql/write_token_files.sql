WITH cur AS (
  SELECT * FROM article_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified DESC, ingested DESC) = 1
),
docs AS (
  SELECT path, string_split(path, '/')[-2] AS split, TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([0-9]+)_', 1) AS INTEGER) AS label,
         regexp_replace(try(decode(content)), '^\x{FEFF}', '') AS text
  FROM cur
  WHERE content IS NOT NULL AND octet_length(content) = length AND try(decode(content)) IS NOT NULL
),
toks AS (SELECT path, split, list_filter(regexp_extract_all(lower(text), '\.{3}|[#№]?(?:\d+(?:[.,]\d+)+|[\p{L}\p{N}]+)(?:[''’ʼ—–-](?:\d+(?:[.,]\d+)+|[\p{L}\p{N}]+))*%?'), lambda x: length(x) > 1) AS tokens FROM docs),
ex AS (SELECT path, split, unnest(tokens) AS token, generate_subscripts(tokens, 1)::INTEGER AS line_no FROM toks)
SELECT 'corpus/tokens/' || split || '/' || regexp_extract(path, '([^/]*)$', 1) AS path, line_no, token FROM ex
