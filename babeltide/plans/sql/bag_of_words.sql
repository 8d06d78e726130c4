WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sub_id ORDER BY rev DESC) AS rn FROM submissions
  ) WHERE rn = 1
),
w AS (
  SELECT sub_id, lower(unnest(regexp_extract_all(body, '[\p{L}\p{M}\p{N}_]+'))) AS word
  FROM latest WHERE body IS NOT NULL
),
per AS (SELECT sub_id, word, count(*) AS n FROM w GROUP BY sub_id, word),
vocab AS (
  SELECT word, CAST(row_number() OVER (ORDER BY sum(n) DESC, word) - 1 AS INTEGER) AS term_index
  FROM per GROUP BY word
)
SELECT p.sub_id, p.word, v.term_index, CAST(p.n AS BIGINT) AS count
FROM per p JOIN vocab v ON p.word = v.word
