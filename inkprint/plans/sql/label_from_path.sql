SELECT path, corpus, string_split(path, '/')[-2] AS split,
       regexp_extract(path, '([^/]*)$', 1) AS name, TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([0-9]+)_', 1) AS INTEGER) AS label
FROM (SELECT DISTINCT path, 'raw' AS corpus FROM article_files
      UNION SELECT DISTINCT path, 'tokens' AS corpus FROM token_lines)
