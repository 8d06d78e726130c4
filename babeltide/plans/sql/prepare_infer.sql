WITH c AS (SELECT shard, line_no, text, trim(upper(replace(regexp_replace(text, '[0-9]', '', 'g'), 'ß', 'SS')), ' ') AS cleaned FROM line_texts)
SELECT shard, line_no, text, cleaned, CASE WHEN length(cleaned) = 0 THEN CAST([] AS VARCHAR[]) ELSE list_transform(generate_series(1, length(cleaned), 3), lambda i: substring(cleaned, i, 6)) END AS tokens FROM c
