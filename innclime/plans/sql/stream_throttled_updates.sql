WITH intervals AS (
    SELECT hotel_id, w.wthr_date, make_timestamptz((us // 400000000 + 1) * 400000000) AS flushed_at,
           count(*) AS n_new, sum(c) AS sum_new
    FROM hotels JOIN feed w ON cell = geohash AND c IS NOT NULL
    JOIN listed_texts d ON d.wthr_date IS NOT DISTINCT FROM w.wthr_date
    GROUP BY ALL
)
SELECT hotel_id, wthr_date, flushed_at, n_new, (sum(n_new) OVER so_far)::BIGINT AS n,
       sum(sum_new) OVER so_far / sum(n_new) OVER so_far AS avg_tmpr_c
FROM intervals WINDOW so_far AS (PARTITION BY hotel_id, wthr_date ORDER BY flushed_at)
