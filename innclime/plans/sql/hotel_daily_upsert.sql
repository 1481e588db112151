WITH stored AS (
    FROM published
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_id DESC) = 1 AND status = 'ok'
), fresh AS (
    SELECT hotel_id || '/' || date_text AS msg_key, avg(c) AS avg_tmpr_c
    FROM (FROM hotels, (SELECT DISTINCT coalesce(wthr_date, 'null') AS date_text FROM day_records))
    LEFT JOIN archive ON cell = geohash AND coalesce(wthr_date, 'null') = date_text
    GROUP BY ALL
)
SELECT coalesce(s.msg_key, t.msg_key) AS msg_key,
       CASE WHEN t.msg_key IS NULL THEN 'insert' WHEN s.msg_key IS NULL THEN 'keep'
            ELSE 'update' END AS action,
       if(s.msg_key IS NULL, t.avg_tmpr_c, s.avg_tmpr_c) AS avg_tmpr_c,
       t.avg_tmpr_c AS previous_tmpr_c
FROM stored t FULL JOIN fresh s ON s.msg_key = t.msg_key
