SELECT hotel_id, w.wthr_date,
       count(*) FILTER (stored) AS n_before, avg(c) FILTER (stored) AS avg_before_c,
       count(*) AS n_after, avg(c) AS avg_after_c
FROM (SELECT cell, wthr_date, c, true AS stored FROM archive
      UNION ALL SELECT cell, wthr_date, c, false FROM feed) w
JOIN hotels ON geohash = cell JOIN listed_texts d ON d.wthr_date IS NOT DISTINCT FROM w.wthr_date
WHERE c IS NOT NULL GROUP BY ALL HAVING NOT bool_and(stored)
