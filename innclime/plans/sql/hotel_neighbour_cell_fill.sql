WITH neighbours AS (
    SELECT hotel_id, real_date, count(*) AS n, avg(c) AS c
    FROM (FROM hotels JOIN grid ON cell = geohash, touching) h
    JOIN grid g ON g.y = h.y + dy AND g.x = (h.x + dx + 1024) % 1024
    JOIN archive w ON w.cell = g.cell AND c IS NOT NULL
    GROUP BY ALL
)
SELECT hotel_id, real_date AS wthr_date,
       CASE WHEN own.n > 0 THEN 'own' WHEN near.n > 0 THEN 'neighbours' ELSE 'none' END AS origin,
       coalesce(own.n, near.n, 0) AS n, coalesce(own.c, near.c) AS avg_tmpr_c
FROM (FROM hotels, listed_dates)
LEFT JOIN hotel_means own USING (hotel_id, real_date)
LEFT JOIN neighbours near USING (hotel_id, real_date)
