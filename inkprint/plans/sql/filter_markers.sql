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
)
SELECT path, line_no, label, token FROM rows WHERE token IN (SELECT word FROM mk WHERE list_name = 'term_report')
