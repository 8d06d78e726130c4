WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sub_id ORDER BY rev DESC) AS rn FROM submissions
  ) WHERE rn = 1
),
d_det AS (SELECT * FROM detectors WHERE model_id = 1),
d_src AS (SELECT sub_id AS id, body AS t FROM latest),
d_txt AS (
  SELECT id, CASE WHEN (SELECT clean FROM d_det)
                  THEN trim(upper(replace(regexp_replace(t, '[0-9]', '', 'g'), 'ß', 'SS')), ' ')
                  ELSE t END AS t
  FROM d_src
),
d_win AS (
  SELECT id, substring(t, i, (SELECT window_size FROM d_det)) AS token
  FROM (SELECT id, t, unnest(generate_series(1, length(t), (SELECT step_size FROM d_det))) AS i
        FROM d_txt WHERE length(t) > 0)
),
d_tok AS (SELECT DISTINCT token FROM d_win),
d_m1 AS (SELECT token, hex(encode(token)) AS hx, CAST(octet_length(encode(token)) AS UBIGINT) AS n FROM d_tok),
d_m2 AS (
  SELECT token, n,
    list_transform(range(0, CAST(n // 4 AS BIGINT)), lambda i:
        CAST('0x' || substr(hx, CAST(8 * i + 1 AS BIGINT), 2) AS UBIGINT)
      | (CAST('0x' || substr(hx, CAST(8 * i + 3 AS BIGINT), 2) AS UBIGINT) << 8)
      | (CAST('0x' || substr(hx, CAST(8 * i + 5 AS BIGINT), 2) AS UBIGINT) << 16)
      | (CAST('0x' || substr(hx, CAST(8 * i + 7 AS BIGINT), 2) AS UBIGINT) << 24)) AS words,
    CASE WHEN n % 4 >= 1 THEN CAST('0x' || substr(hx, CAST(8 * (n // 4) + 1 AS BIGINT), 2) AS UBIGINT) ELSE CAST(0 AS UBIGINT) END AS t0,
    CASE WHEN n % 4 >= 2 THEN CAST('0x' || substr(hx, CAST(8 * (n // 4) + 3 AS BIGINT), 2) AS UBIGINT) ELSE CAST(0 AS UBIGINT) END AS t1,
    CASE WHEN n % 4 >= 3 THEN CAST('0x' || substr(hx, CAST(8 * (n // 4) + 5 AS BIGINT), 2) AS UBIGINT) ELSE CAST(0 AS UBIGINT) END AS t2
  FROM d_m1
),
d_m3 AS (
  SELECT token, n, t0 | (t1 << 8) | (t2 << 16) AS kt,
    list_reduce(
      list_transform(words, lambda k: ((((((((k) * CAST(3432918353 AS UBIGINT)) % 4294967296) << 15) | ((((k) * CAST(3432918353 AS UBIGINT)) % 4294967296) >> 17)) % 4294967296)) * CAST(461845907 AS UBIGINT)) % 4294967296),
      lambda h, k: (((((xor(h, k) << 13) | (xor(h, k) >> 19)) % 4294967296) * CAST(5 AS UBIGINT)) + CAST(3864292196 AS UBIGINT)) % 4294967296,
      CAST(42 AS UBIGINT)) AS h
  FROM d_m2
),
d_m4 AS (
  SELECT token, n,
    CASE WHEN n % 4 = 0 THEN h ELSE xor(h, ((((((((kt) * CAST(3432918353 AS UBIGINT)) % 4294967296) << 15) | ((((kt) * CAST(3432918353 AS UBIGINT)) % 4294967296) >> 17)) % 4294967296)) * CAST(461845907 AS UBIGINT)) % 4294967296) END AS h
  FROM d_m3
),
d_m5 AS (SELECT token, xor(xor(h, n), xor(h, n) >> 16) AS h FROM d_m4),
d_m6 AS (SELECT token, (h * CAST(2246822507 AS UBIGINT)) % 4294967296 AS h FROM d_m5),
d_m7 AS (SELECT token, xor(h, h >> 13) AS h FROM d_m6),
d_m8 AS (SELECT token, (h * CAST(3266489909 AS UBIGINT)) % 4294967296 AS h FROM d_m7),
d_m9 AS (SELECT token, xor(h, h >> 16) AS h FROM d_m8),
d_bkt AS (
  SELECT token,
    CAST(((CASE WHEN h >= 2147483648 THEN CAST(h AS BIGINT) - 4294967296 ELSE CAST(h AS BIGINT) END)
           % (SELECT hash_width FROM d_det) + (SELECT hash_width FROM d_det)) % (SELECT hash_width FROM d_det) AS BIGINT) AS bucket
  FROM d_m9
),
d_cnt AS (SELECT w.id, b.bucket, count(*) AS c FROM d_win w JOIN d_bkt b ON w.token = b.token GROUP BY 1, 2),
d_x AS (
  SELECT id, bucket,
    c / power(sum(power(c, (SELECT norm_p FROM d_det))) OVER (PARTITION BY id), 1.0 / (SELECT norm_p FROM d_det)) AS x
  FROM d_cnt
),
d_w AS (
  SELECT layer, n_out, (g - 1) // n_out AS i, (g - 1) % n_out AS j, weights[g] AS w
  FROM (SELECT layer, n_out, weights, unnest(generate_series(1, n_in * n_out)) AS g
        FROM detector_weights WHERE model_id = 1)
),
d_b AS (
  SELECT layer, g - 1 AS j, biases[g] AS b
  FROM (SELECT layer, biases, unnest(generate_series(1, n_out)) AS g FROM detector_weights WHERE model_id = 1)
),
d_h AS (
  SELECT z.id, z.j, 1.0 / (1.0 + exp(-(z.z + b.b))) AS a
  FROM (SELECT x.id, w.j, sum(x.x * w.w) AS z FROM d_x x JOIN d_w w ON w.layer = 0 AND x.bucket = w.i GROUP BY 1, 2) z
  JOIN d_b b ON b.layer = 0 AND b.j = z.j
),
d_s AS (
  SELECT z.id, z.j AS k, z.z + b.b AS s
  FROM (SELECT h.id, w.j, sum(h.a * w.w) AS z FROM d_h h JOIN d_w w ON w.layer = 1 AND h.j = w.i GROUP BY 1, 2) z
  JOIN d_b b ON b.layer = 1 AND b.j = z.j
),
d_e AS (SELECT id, k, s, exp(s - max(s) OVER (PARTITION BY id)) AS e FROM d_s),
d_pred AS (
  SELECT id, k, s, e / sum(e) OVER (PARTITION BY id) AS prob,
    row_number() OVER (PARTITION BY id ORDER BY s DESC, k) AS rk
  FROM d_e
),
d_top AS (
  SELECT s.id, CAST(coalesce(p.k, 0) AS INTEGER) AS class_index,
         (SELECT labels FROM d_det)[coalesce(p.k, 0) + 1] AS lang
  FROM d_src s LEFT JOIN d_pred p ON s.id = p.id AND p.rk = 1
),
tagged AS (SELECT l.*, d.lang FROM latest l JOIN d_top d ON l.sub_id = d.id),
per AS (SELECT account_id, lang, count(*) AS n FROM tagged GROUP BY 1, 2),
top AS (SELECT account_id, lang, n FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY n DESC, lang) AS r FROM per WHERE lang <> 'UNKNOWN') WHERE r = 1)
SELECT a.account_id, CAST(sum(a.n) AS BIGINT) AS n_messages,
       CAST(count(*) FILTER (WHERE a.lang <> 'UNKNOWN') AS BIGINT) AS n_languages,
       any_value(t.lang) AS top_lang, any_value(t.n) / sum(a.n) AS top_share
FROM per a LEFT JOIN top t ON a.account_id = t.account_id GROUP BY a.account_id
