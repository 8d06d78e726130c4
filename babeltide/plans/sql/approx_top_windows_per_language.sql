WITH t AS (SELECT shard, count(*) AS n, min(line_no) AS mn, max(line_no) AS mx FROM line_texts GROUP BY shard),
l AS (SELECT shard, count(*) AS n, min(line_no) AS mn, max(line_no) AS mx FROM line_labels GROUP BY shard),
good AS (SELECT t.shard FROM t JOIN l ON t.shard = l.shard
         WHERE t.n = l.n AND t.n > 0 AND t.mn = 1 AND t.mx = t.n AND l.mn = 1 AND l.mx = l.n),
corpus AS (
  SELECT split_part(x.shard, '-', 1) AS split, x.shard, x.line_no,
         regexp_replace(x.text, '\r$', '') AS sentence,
         regexp_replace(y.label, '\r$', '') AS label
  FROM line_texts x JOIN line_labels y ON x.shard = y.shard AND x.line_no = y.line_no
  WHERE x.shard IN (SELECT shard FROM good)
),
cat AS (
  SELECT regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS code,
         lower(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS norm,
         nullif(lower(regexp_replace(wiki_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), '') AS wiki
  FROM lang_catalog
),
coded AS (
  SELECT k.sentence, coalesce(c1.code, c2.code, 'UNKNOWN') AS code
  FROM corpus k
  LEFT JOIN cat c1 ON lower(regexp_replace(k.label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = c1.norm
  LEFT JOIN cat c2 ON lower(regexp_replace(k.label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = c2.wiki
  WHERE k.split = 'train'
),
windows AS (
  SELECT code, substring(sentence, i, 6) AS token
  FROM (SELECT code, sentence, unnest(generate_series(1, length(sentence), 3)) AS i
        FROM coded WHERE code <> 'UNKNOWN' AND length(sentence) > 0)
),
counts AS (SELECT code, token, count(*) AS n FROM windows GROUP BY code, token),
ranked AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY n DESC, token) AS r FROM counts)
SELECT code, token, CAST(n AS BIGINT) AS est_n FROM ranked WHERE r <= 20
