WITH point_days AS (
    SELECT lat, lng, real_date, avg(c) AS c FROM archive
    WHERE c IS NOT NULL AND real_date IS NOT NULL GROUP BY ALL
)
SELECT hotel_id, real_date AS wthr_date, count(*) AS n_points,
       sum(c / greatest(km, 1)) / sum(1 / greatest(km, 1)) AS avg_tmpr_c
FROM distances JOIN point_days USING (lat, lng) WHERE km <= 20 GROUP BY ALL
