WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sub_id ORDER BY rev DESC) AS rn FROM submissions
  ) WHERE rn = 1
),
s AS (
  SELECT sub_id, unnest(parts) AS sentence, generate_subscripts(parts, 1) - 1 AS sent_no
  FROM (SELECT sub_id, regexp_extract_all(body, '[^.!?\n\r\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][^.!?\n\r]*[.!?]*') AS parts FROM latest WHERE body IS NOT NULL)
),
w AS (SELECT sub_id, sent_no, regexp_extract_all(sentence, '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS words FROM s),
c AS (
  SELECT sub_id, sent_no, words, unnest(generate_series(0, (len(words) - 1) // 30)) AS chunk_no
  FROM w WHERE len(words) > 0
)
SELECT sub_id, CAST(sent_no AS INTEGER) AS sent_no, CAST(chunk_no AS INTEGER) AS chunk_no,
       array_to_string(words[chunk_no * 30 + 1 : chunk_no * 30 + 30], ' ') AS chunk,
       CAST(len(words[chunk_no * 30 + 1 : chunk_no * 30 + 30]) AS INTEGER) AS n_words
FROM c
