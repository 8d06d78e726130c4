WITH cat AS (
  SELECT regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS code,
         lower(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS norm,
         nullif(lower(regexp_replace(wiki_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), '') AS wiki,
         row_number() OVER (ORDER BY regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS idx
  FROM lang_catalog
),
l AS (
  SELECT shard, line_no, label,
         lower(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS norm
  FROM line_labels
)
SELECT l.shard, l.line_no, l.label,
       coalesce(c1.code, c2.code, 'UNKNOWN') AS code,
       CAST(coalesce(c1.idx, c2.idx, 0) AS INTEGER) AS class_index
FROM l
LEFT JOIN cat c1 ON l.norm = c1.norm
LEFT JOIN cat c2 ON l.norm = c2.wiki
