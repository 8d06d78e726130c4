WITH per_rev AS (
  SELECT sub_id, rev, any_value(account_id) AS account_id, any_value(channel) AS channel,
         any_value(created_at) AS created_at, any_value(received_at) AS received_at,
         any_value(body) AS body
  FROM submissions GROUP BY sub_id, rev
),
r AS (
  SELECT *,
         CASE WHEN body IS NULL OR regexp_full_match(body, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'no_body'
              WHEN created_at IS NULL THEN 'no_created_at'
              WHEN created_at > received_at THEN 'clock_skew' END AS reason
  FROM per_rev
)
SELECT sub_id, rev, account_id,
       lower(regexp_replace(channel, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS channel_norm,
       created_at, received_at, body, reason IS NULL AS valid, reason
FROM r
