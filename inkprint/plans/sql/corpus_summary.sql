WITH cur AS (
  SELECT * FROM article_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified DESC, ingested DESC) = 1
),
checked AS (
  SELECT path, string_split(path, '/')[-2] AS split, TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([0-9]+)_', 1) AS INTEGER) AS label,
         coalesce(content IS NOT NULL AND octet_length(content) = length AND try(decode(content)) IS NOT NULL, false) AS ok,
         content
  FROM cur
),
per_file AS (
  SELECT split, label, ok,
         CASE WHEN ok THEN octet_length(content) END AS bytes,
         CASE WHEN ok THEN regexp_replace(try(decode(content)), '^\x{FEFF}', '') END AS text
  FROM checked
)
SELECT split, label, count(*)::BIGINT AS n_files, count(*) FILTER (WHERE NOT ok)::BIGINT AS n_rejected,
       coalesce(sum(bytes), 0)::BIGINT AS n_bytes,
       coalesce(sum(CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN 0
                         ELSE len(string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) END), 0)::BIGINT AS n_lines,
       coalesce(sum(len(list_filter(string_split_regex(lower(text), '[ ,.!?№()*+\-/—\\"_$\r\n]'), lambda x: x <> ''))), 0)::BIGINT AS n_tokens
FROM per_file GROUP BY split, label
