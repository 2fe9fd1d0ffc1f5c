WITH cur AS (
  SELECT * FROM article_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified DESC, ingested DESC) = 1
),
docs AS (
  SELECT path, string_split(path, '/')[-2] AS split, TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([0-9]+)_', 1) AS INTEGER) AS label,
         regexp_replace(try(decode(content)), '^\x{FEFF}', '') AS text
  FROM cur
  WHERE content IS NOT NULL AND octet_length(content) = length AND try(decode(content)) IS NOT NULL
)
SELECT path, split, label, regexp_replace(text, '\r\n?', chr(10), 'g') AS text FROM docs
