SELECT wthr_date, count(*) AS n_rows,
       count(*) - count(DISTINCT (lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_year, wthr_month, wthr_day))
           AS n_repeats,
       count(*) - count(c) AS n_no_c,
       count(*) - count(*) FILTER (isfinite(avg_tmpr_f)) AS n_no_f,
       count(*) - count(cell) AS n_bad_coordinates,
       count(*) FILTER (lat = 0 AND lng = 0) AS n_origin,
       count(*) - count(*) FILTER (wthr_year || '-' || wthr_month || '-' || wthr_day = wthr_date)
           AS n_misfiled,
       count(DISTINCT cell) AS n_cells
FROM archive GROUP BY ALL
