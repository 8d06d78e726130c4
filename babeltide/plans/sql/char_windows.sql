SELECT shard, line_no, CAST((i - 1) / 3 AS INTEGER) AS pos, substring(text, i, 6) AS token
FROM (SELECT shard, line_no, text, unnest(generate_series(1, length(text), 3)) AS i
      FROM line_texts WHERE length(text) > 0)
