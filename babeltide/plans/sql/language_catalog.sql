WITH c AS (
  SELECT
    nullif(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS label,
    nullif(regexp_replace(english, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS english,
    nullif(regexp_replace(wiki_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS wiki_code,
    nullif(regexp_replace(iso_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS iso_code,
    nullif(regexp_replace(german, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS german,
    nullif(regexp_replace(family, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS family,
    regexp_replace(writing_system, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ws,
    regexp_replace(synonyms, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS syn
  FROM lang_catalog
)
SELECT
  CAST(row_number() OVER (ORDER BY label) AS INTEGER) AS class_index,
  label, english, wiki_code, iso_code, german, family,
  coalesce(list_filter(list_transform(string_split(ws, ':::'),
      lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda x: x <> ''),
    CAST([] AS VARCHAR[])) AS writing_systems,
  coalesce(list_filter(list_transform(string_split(syn, ':::'),
      lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda x: x <> ''),
    CAST([] AS VARCHAR[])) AS synonyms
FROM c
