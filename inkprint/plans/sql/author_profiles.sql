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
rows AS (
  SELECT path, line_no, string_split(path, '/')[-2] AS split, TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([0-9]+)_', 1) AS INTEGER) AS label, token
  FROM (SELECT DISTINCT path, line_no, token FROM token_lines)
),
totals AS (SELECT label, count(*)::BIGINT AS total FROM rows GROUP BY label),
m AS (SELECT idx, word FROM mk WHERE list_name = 'frequency'),
k AS (SELECT count(*)::BIGINT AS k FROM m),
counts AS (SELECT label, token, count(*)::BIGINT AS c FROM rows WHERE token IN (SELECT word FROM m) GROUP BY label, token)
SELECT t.label, m.word AS marker, (coalesce(c.c, 0) + 1)::DOUBLE / (t.total + k.k)::DOUBLE AS value
FROM totals t CROSS JOIN m CROSS JOIN k
LEFT JOIN counts c ON c.label IS NOT DISTINCT FROM t.label AND c.token = m.word
