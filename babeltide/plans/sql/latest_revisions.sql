WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sub_id ORDER BY rev DESC) AS rn FROM submissions
  ) WHERE rn = 1
),
agg AS (
  SELECT sub_id, CAST(count(DISTINCT rev) AS BIGINT) AS n_revisions, min(received_at) AS first_received_at
  FROM submissions GROUP BY sub_id
)
SELECT l.sub_id, l.rev, l.account_id, l.channel, l.lang_hint, l.created_at, l.received_at, l.body,
       a.n_revisions, a.first_received_at
FROM latest l JOIN agg a ON l.sub_id = a.sub_id
