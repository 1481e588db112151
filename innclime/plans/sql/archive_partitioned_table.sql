SELECT nullif(wthr_year, '') AS wthr_year, nullif(wthr_month, '') AS wthr_month,
       nullif(wthr_day, '') AS wthr_day, count(*) AS n_rows, count(DISTINCT wthr_date) AS n_dates,
       count(c) AS n_measured, min(c) AS min_tmpr_c, max(c) AS max_tmpr_c
FROM archive GROUP BY 1, 2, 3
