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
)
SELECT list_name, idx AS index, word FROM mk
