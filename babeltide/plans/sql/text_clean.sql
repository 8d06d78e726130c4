SELECT shard, line_no,
       trim(upper(replace(regexp_replace(text, '[0-9]', '', 'g'), 'ß', 'SS')), ' ') AS cleaned
FROM line_texts
