WITH days AS (
    SELECT wthr_date, wthr_year, wthr_month, wthr_day, real_date, count(*) AS n_rows,
           if(len(split(wthr_date, '-')) = 3, split(wthr_date, '-'), NULL) AS pieces
    FROM archive GROUP BY ALL
)
SELECT wthr_date, wthr_year, wthr_month, wthr_day,
       pieces[1] AS split_year, pieces[2] AS split_month, pieces[3] AS split_day,
       real_date AS calendar_date,
       CASE WHEN real_date IS NULL THEN 'bad_date'
            WHEN pieces[1] = wthr_year AND pieces[2] = wthr_month AND pieces[3] = wthr_day THEN 'ok'
            ELSE 'misfiled' END AS status,
       n_rows
FROM days
