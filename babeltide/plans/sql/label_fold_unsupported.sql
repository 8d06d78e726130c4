WITH cat AS (
  SELECT DISTINCT lower(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS norm
  FROM lang_catalog
)
SELECT l.shard, l.line_no,
       CASE WHEN c.norm IS NOT NULL THEN l.label ELSE 'UNKNOWN' END AS label_out
FROM line_labels l
LEFT JOIN cat c ON lower(regexp_replace(l.label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = c.norm
