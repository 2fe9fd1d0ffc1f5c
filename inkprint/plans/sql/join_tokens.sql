WITH rows AS (
  SELECT path, line_no, string_split(path, '/')[-2] AS split, TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([0-9]+)_', 1) AS INTEGER) AS label, token
  FROM (SELECT DISTINCT path, line_no, token FROM token_lines)
)
SELECT path, count(*)::BIGINT AS n_lines, string_agg(token, chr(10) ORDER BY line_no, token) AS text FROM rows GROUP BY path
