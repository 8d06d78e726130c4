WITH cat AS (
  SELECT regexp_replace(label, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS code,
         lower(regexp_replace(label, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS nl,
         nullif(lower(regexp_replace(wiki_code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS nw,
         nullif(lower(regexp_replace(english, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS ne
  FROM lang_catalog
),
h AS (
  SELECT lang_hint, CAST(count(*) AS BIGINT) AS n_rows,
         lower(regexp_replace(lang_hint, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS nh
  FROM submissions WHERE lang_hint IS NOT NULL GROUP BY lang_hint
),
hb AS (SELECT *, regexp_extract(nh, '^([^-_]*)', 1) AS base FROM h)
SELECT lang_hint,
       coalesce(
         (SELECT min(code) FROM cat WHERE cat.nl = hb.nh OR cat.nw = hb.nh),
         (SELECT min(code) FROM cat WHERE cat.nl = hb.base OR cat.nw = hb.base),
         (SELECT min(code) FROM cat WHERE cat.ne = hb.nh)) AS code,
       n_rows
FROM hb
