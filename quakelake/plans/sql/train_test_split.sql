-- Hash split of the distinct ids: md5('42:' || id), first 8 hex digits, modulo 100.
SELECT id, CAST(CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket,
       CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS BIGINT) % 100 < 80 AS is_train,
       count(*) AS n_rows
FROM serving_events GROUP BY id
