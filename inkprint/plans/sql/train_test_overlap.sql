WITH cur AS (
  SELECT * FROM article_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified DESC, ingested DESC) = 1
),
docs AS (
  SELECT path, string_split(path, '/')[-2] AS split, TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([0-9]+)_', 1) AS INTEGER) AS label,
         list_filter(string_split_regex(lower(regexp_replace(try(decode(content)), '^\x{FEFF}', '')),
                                        '[ ,.!?№()*+\-/—\\"_$\r\n]'), lambda x: x <> '') AS tokens
  FROM cur
  WHERE content IS NOT NULL AND octet_length(content) = length AND try(decode(content)) IS NOT NULL
),
runs AS (
  SELECT path, split, label, tokens[i:i + 4] AS run
  FROM (SELECT *, unnest(range(1, len(tokens) - 3)) AS i FROM docs)
),
known AS (SELECT DISTINCT run FROM runs WHERE split = 'train' AND label IS NOT NULL),
found AS (
  SELECT path, count(*) AS n_runs, count(known.run) AS n_shared
  FROM runs LEFT JOIN known ON runs.run = known.run WHERE split = 'test' GROUP BY path
)
SELECT docs.path, label, coalesce(n_runs, 0)::BIGINT AS n_runs, coalesce(n_shared, 0)::BIGINT AS n_shared,
       n_shared::DOUBLE / n_runs::DOUBLE AS share
FROM docs LEFT JOIN found ON docs.path = found.path
WHERE split = 'test'
