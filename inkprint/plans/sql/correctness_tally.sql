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
split_docs AS (
  SELECT path, split, label,
         CASE WHEN text = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END AS l
  FROM docs
),
lines AS (
  SELECT path, split, label, unnest(l) AS text, generate_subscripts(l, 1)::INTEGER AS line_no
  FROM split_docs
),
toks AS (
  SELECT path, line_no, split, label, text,
         list_filter(string_split_regex(lower(text), '[ ,.!?№()*+\-/—\\"_$\r\n]'), lambda x: x <> '') AS tokens
  FROM lines
)
SELECT split, (1 + len(tokens) % 24) = label AS correct, count(*)::BIGINT AS n
FROM toks GROUP BY ALL
