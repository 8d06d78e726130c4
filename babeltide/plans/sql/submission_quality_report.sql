WITH per_rev AS (
  SELECT sub_id, rev, count(*) AS copies, any_value(channel) AS channel, any_value(body) AS body,
         any_value(created_at) AS created_at, any_value(received_at) AS received_at
  FROM submissions GROUP BY sub_id, rev
)
SELECT lower(regexp_replace(channel, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS channel_norm,
       CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_redelivered,
       CAST(count(*) FILTER (WHERE rev > 1) AS BIGINT) AS n_edits,
       CAST(count(*) FILTER (WHERE body IS NULL OR regexp_full_match(body, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS BIGINT) AS n_no_body,
       CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS n_no_created_at,
       CAST(count(*) FILTER (WHERE received_at > created_at + INTERVAL 1 HOUR) AS BIGINT) AS n_late,
       CAST(count(*) FILTER (WHERE created_at > received_at) AS BIGINT) AS n_clock_skew
FROM per_rev GROUP BY 1
