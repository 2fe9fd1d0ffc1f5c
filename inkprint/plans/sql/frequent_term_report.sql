WITH rows AS (
  SELECT path, line_no, string_split(path, '/')[-2] AS split, TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([0-9]+)_', 1) AS INTEGER) AS label, token
  FROM (SELECT DISTINCT path, line_no, token FROM token_lines)
),
totals AS (SELECT label, count(*)::BIGINT AS total FROM rows GROUP BY label),
counts AS (SELECT label, token, count(*)::BIGINT AS n FROM rows GROUP BY label, token HAVING count(*) > 10)
SELECT c.token, c.label, c.n, t.total, c.n::DOUBLE / t.total::DOUBLE AS freq
FROM counts c JOIN totals t ON c.label IS NOT DISTINCT FROM t.label
ORDER BY c.token, c.label NULLS FIRST
