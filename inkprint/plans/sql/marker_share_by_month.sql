WITH mk AS (
  SELECT list_name, word, (row_number() OVER (PARTITION BY list_name ORDER BY first_pos, word) - 1)::INTEGER AS idx
  FROM (
    SELECT list_name, w AS word, min(position) AS first_pos
    FROM (SELECT list_name, position,
                 lower(regexp_replace(word, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS w
          FROM marker_lists)
    WHERE w <> ''
    GROUP BY list_name, w
  )
),
cur AS (
  SELECT * FROM article_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified DESC, ingested DESC) = 1
),
files AS (
  SELECT TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([0-9]+)_', 1) AS INTEGER) AS label, date_trunc('month', modified AT TIME ZONE 'UTC') AS month,
         list_filter(string_split_regex(lower(regexp_replace(try(decode(content)), '^\x{FEFF}', '')), '[ ,.!?№()*+\-/—\\"_$\r\n]'), lambda x: x <> '') AS tokens
  FROM cur
  WHERE content IS NOT NULL AND octet_length(content) = length AND try(decode(content)) IS NOT NULL
),
counted AS (
  SELECT label, month, len(tokens) AS n, len(list_filter(tokens, lambda x: list_contains(ml, x))) AS m
  FROM files CROSS JOIN (SELECT list(word) AS ml FROM mk WHERE list_name = 'frequency')
)
SELECT label, month, count(*)::BIGINT AS n_files, sum(n)::BIGINT AS n_tokens, sum(m)::BIGINT AS n_markers,
       CASE WHEN sum(n) = 0 THEN 0.0 ELSE sum(m)::DOUBLE / sum(n)::DOUBLE END AS share
FROM counted GROUP BY label, month
