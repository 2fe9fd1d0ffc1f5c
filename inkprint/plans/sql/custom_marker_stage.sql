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
),
counted AS (
  SELECT t.path, t.line_no, t.label, t.split, t.text, len(t.tokens)::BIGINT AS n, m.idx, m.word,
         len(list_filter(t.tokens, lambda x: x = m.word))::BIGINT AS c
  FROM toks t, (SELECT idx, word FROM mk WHERE list_name = 'custom') m
)
SELECT path, line_no, idx AS index, word, CASE WHEN n = 0 THEN 0.0 ELSE c::DOUBLE / n::DOUBLE END AS value FROM counted
