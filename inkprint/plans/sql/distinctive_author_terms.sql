WITH rows AS (
  SELECT TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([0-9]+)_', 1) AS INTEGER) AS label, token
  FROM (SELECT DISTINCT path, line_no, token FROM token_lines)
),
counts AS (SELECT label, token, count(*)::BIGINT AS n FROM rows WHERE label IS NOT NULL GROUP BY label, token),
seen AS (
  SELECT label, token, n, (sum(n) OVER (PARTITION BY token) - n)::BIGINT AS n_others,
         (sum(n) OVER (PARTITION BY label))::DOUBLE AS own,
         (sum(n) OVER () - sum(n) OVER (PARTITION BY label))::DOUBLE AS others
  FROM counts
),
scored AS (
  SELECT *, (n + n_others) / (own + others) AS share,
         2 * (n * ln(n / (own * share))
              + CASE WHEN n_others > 0 THEN n_others * ln(n_others / (others * share)) ELSE 0 END) AS score
  FROM seen WHERE others > 0 AND n / own > n_others / others
)
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY score DESC, token))::INTEGER AS rank,
       token, n, n_others, score
FROM scored
QUALIFY rank <= 20
