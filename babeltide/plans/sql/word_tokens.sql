WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sub_id ORDER BY rev DESC) AS rn FROM submissions
  ) WHERE rn = 1
),
w AS (
  SELECT sub_id, regexp_extract_all(body, '[\p{L}\p{M}\p{N}_]+') AS parts
  FROM latest WHERE body IS NOT NULL
)
SELECT sub_id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, lower(unnest(parts)) AS word
FROM w
