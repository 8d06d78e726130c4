WITH t AS (
  SELECT shard, count(*) AS n, min(line_no) AS mn, max(line_no) AS mx,
         count(*) FILTER (WHERE regexp_replace(text, '\r$', '') = '') AS n_empty_text,
         count(*) FILTER (WHERE suffix(text, chr(13))) AS n_crlf
  FROM line_texts GROUP BY shard
),
l AS (
  SELECT shard, count(*) AS n, min(line_no) AS mn, max(line_no) AS mx,
         count(*) FILTER (WHERE regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS n_blank_label
  FROM line_labels GROUP BY shard
)
SELECT coalesce(t.shard, l.shard) AS shard,
       CAST(coalesce(t.n, 0) AS BIGINT) AS n_text,
       CAST(coalesce(l.n, 0) AS BIGINT) AS n_label,
       coalesce(t.n = l.n AND t.n > 0 AND t.mn = 1 AND t.mx = t.n AND l.mn = 1 AND l.mx = l.n, false) AS aligned,
       CAST(coalesce(t.n_empty_text, 0) AS BIGINT) AS n_empty_text,
       CAST(coalesce(t.n_crlf, 0) AS BIGINT) AS n_crlf,
       CAST(coalesce(l.n_blank_label, 0) AS BIGINT) AS n_blank_label
FROM t FULL OUTER JOIN l ON t.shard = l.shard
