SELECT path, content, length, timezone('UTC', modified) AS modified, timezone('UTC', ingested) AS ingested
FROM article_files
QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified DESC, ingested DESC) = 1
