WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sub_id ORDER BY rev DESC) AS rn FROM submissions
  ) WHERE rn = 1
),
s AS (
  SELECT sub_id, regexp_extract_all(body, '[^.!?\n\r\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][^.!?\n\r]*[.!?]*') AS parts
  FROM latest WHERE body IS NOT NULL
)
SELECT sub_id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS sent_no, unnest(parts) AS sentence
FROM s
