WITH cur AS (
  SELECT * FROM article_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified DESC, ingested DESC) = 1
),
docs AS (
  SELECT path, string_split(path, '/')[-2] AS split, TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([0-9]+)_', 1) AS INTEGER) AS label,
         regexp_replace(try(decode(content)), '^\x{FEFF}', '') AS text
  FROM cur
  WHERE content IS NOT NULL AND octet_length(content) = length AND try(decode(content)) IS NOT NULL
),
best AS (
  SELECT form, min(struct_pack(p := priority, l := lemma)).l AS lemma
  FROM lexicon WHERE lemma IS NOT NULL GROUP BY form
),
lt AS (SELECT path, label, regexp_extract_all(text, '\.{3}|[#№]?(?:\d+(?:[.,]\d+)+|[\p{L}\p{N}]+)(?:[''’ʼ—–-](?:\d+(?:[.,]\d+)+|[\p{L}\p{N}]+))*%?|\S') AS toks FROM docs),
occ AS (SELECT path, label, unnest(toks) AS token, generate_subscripts(toks, 1) AS pos FROM lt),
lem AS (SELECT o.path, o.label, o.pos, coalesce(b.lemma, o.token) AS lemma FROM occ o LEFT JOIN best b ON lower(o.token) = b.form)
SELECT label, lemma, count(*)::BIGINT AS n FROM lem WHERE regexp_matches(lemma, '\p{L}') GROUP BY label, lemma
