WITH f_det AS (SELECT 2048 AS hash_width, 6 AS window_size, 3 AS step_size, false AS clean, 1.0 AS norm_p, CAST([] AS VARCHAR[]) AS labels),
f_src AS (SELECT {'shard': shard, 'line_no': line_no} AS id, text AS t FROM line_texts),
f_txt AS (
  SELECT id, CASE WHEN (SELECT clean FROM f_det)
                  THEN trim(upper(replace(regexp_replace(t, '[0-9]', '', 'g'), 'ß', 'SS')), ' ')
                  ELSE t END AS t
  FROM f_src
),
f_win AS (
  SELECT id, substring(t, i, (SELECT window_size FROM f_det)) AS token
  FROM (SELECT id, t, unnest(generate_series(1, length(t), (SELECT step_size FROM f_det))) AS i
        FROM f_txt WHERE length(t) > 0)
),
f_tok AS (SELECT DISTINCT token FROM f_win),
f_m1 AS (SELECT token, hex(encode(token)) AS hx, CAST(octet_length(encode(token)) AS UBIGINT) AS n FROM f_tok),
f_m2 AS (
  SELECT token, n,
    list_transform(range(0, CAST(n // 4 AS BIGINT)), lambda i:
        CAST('0x' || substr(hx, CAST(8 * i + 1 AS BIGINT), 2) AS UBIGINT)
      | (CAST('0x' || substr(hx, CAST(8 * i + 3 AS BIGINT), 2) AS UBIGINT) << 8)
      | (CAST('0x' || substr(hx, CAST(8 * i + 5 AS BIGINT), 2) AS UBIGINT) << 16)
      | (CAST('0x' || substr(hx, CAST(8 * i + 7 AS BIGINT), 2) AS UBIGINT) << 24)) AS words,
    CASE WHEN n % 4 >= 1 THEN CAST('0x' || substr(hx, CAST(8 * (n // 4) + 1 AS BIGINT), 2) AS UBIGINT) ELSE CAST(0 AS UBIGINT) END AS t0,
    CASE WHEN n % 4 >= 2 THEN CAST('0x' || substr(hx, CAST(8 * (n // 4) + 3 AS BIGINT), 2) AS UBIGINT) ELSE CAST(0 AS UBIGINT) END AS t1,
    CASE WHEN n % 4 >= 3 THEN CAST('0x' || substr(hx, CAST(8 * (n // 4) + 5 AS BIGINT), 2) AS UBIGINT) ELSE CAST(0 AS UBIGINT) END AS t2
  FROM f_m1
),
f_m3 AS (
  SELECT token, n, t0 | (t1 << 8) | (t2 << 16) AS kt,
    list_reduce(
      list_transform(words, lambda k: ((((((((k) * CAST(3432918353 AS UBIGINT)) % 4294967296) << 15) | ((((k) * CAST(3432918353 AS UBIGINT)) % 4294967296) >> 17)) % 4294967296)) * CAST(461845907 AS UBIGINT)) % 4294967296),
      lambda h, k: (((((xor(h, k) << 13) | (xor(h, k) >> 19)) % 4294967296) * CAST(5 AS UBIGINT)) + CAST(3864292196 AS UBIGINT)) % 4294967296,
      CAST(42 AS UBIGINT)) AS h
  FROM f_m2
),
f_m4 AS (
  SELECT token, n,
    CASE WHEN n % 4 = 0 THEN h ELSE xor(h, ((((((((kt) * CAST(3432918353 AS UBIGINT)) % 4294967296) << 15) | ((((kt) * CAST(3432918353 AS UBIGINT)) % 4294967296) >> 17)) % 4294967296)) * CAST(461845907 AS UBIGINT)) % 4294967296) END AS h
  FROM f_m3
),
f_m5 AS (SELECT token, xor(xor(h, n), xor(h, n) >> 16) AS h FROM f_m4),
f_m6 AS (SELECT token, (h * CAST(2246822507 AS UBIGINT)) % 4294967296 AS h FROM f_m5),
f_m7 AS (SELECT token, xor(h, h >> 13) AS h FROM f_m6),
f_m8 AS (SELECT token, (h * CAST(3266489909 AS UBIGINT)) % 4294967296 AS h FROM f_m7),
f_m9 AS (SELECT token, xor(h, h >> 16) AS h FROM f_m8),
f_bkt AS (
  SELECT token,
    CAST(((CASE WHEN h >= 2147483648 THEN CAST(h AS BIGINT) - 4294967296 ELSE CAST(h AS BIGINT) END)
           % (SELECT hash_width FROM f_det) + (SELECT hash_width FROM f_det)) % (SELECT hash_width FROM f_det) AS BIGINT) AS bucket
  FROM f_m9
),
f_cnt AS (SELECT w.id, b.bucket, count(*) AS c FROM f_win w JOIN f_bkt b ON w.token = b.token GROUP BY 1, 2)
SELECT id.shard AS shard, id.line_no AS line_no, CAST(bucket AS INTEGER) AS bucket, CAST(c AS BIGINT) AS count FROM f_cnt
