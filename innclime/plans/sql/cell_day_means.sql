SELECT cell, wthr_date, count(*) AS n_rows, count(c) AS n,
       count(DISTINCT (lat, lng)) FILTER (c IS NOT NULL) AS n_points,
       min(c) AS min_tmpr_c, max(c) AS max_tmpr_c, avg(f) AS avg_tmpr_f, avg(c) AS avg_tmpr_c
FROM archive WHERE cell IS NOT NULL GROUP BY ALL
