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
m AS (SELECT idx, word FROM mk WHERE list_name = 'frequency'),
texts AS (SELECT path, label, count(*) AS n FROM rows WHERE split = 'test' GROUP BY path, label),
authors AS (SELECT label AS candidate, count(*) AS n FROM rows WHERE split = 'train' AND label IS NOT NULL GROUP BY label),
text_shares AS (
  SELECT t.path, t.label, m.word, count(r.token)::DOUBLE / t.n AS share
  FROM texts t CROSS JOIN m LEFT JOIN rows r ON r.path = t.path AND r.token = m.word
  GROUP BY t.path, t.label, t.n, m.word
),
author_shares AS (
  SELECT a.candidate, m.word, count(r.token)::DOUBLE / a.n AS share
  FROM authors a CROSS JOIN m LEFT JOIN rows r ON r.label = a.candidate AND r.split = 'train' AND r.token = m.word
  GROUP BY a.candidate, a.n, m.word
),
spreads AS (
  SELECT word, stddev_pop(share) AS spread FROM author_shares GROUP BY word HAVING min(share) < max(share)
),
distances AS (
  SELECT t.path, t.label, a.candidate, round(avg(abs(t.share - a.share) / s.spread), 9) AS distance
  FROM text_shares t JOIN author_shares a USING (word) JOIN spreads s USING (word)
  GROUP BY t.path, t.label, a.candidate
)
SELECT path, label, (row_number() OVER (PARTITION BY path ORDER BY distance, candidate))::INTEGER AS rank, candidate, distance
FROM distances
