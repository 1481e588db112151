WITH stored AS (
    SELECT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, nullif(wthr_year, '') AS wthr_year,
           nullif(wthr_month, '') AS wthr_month, nullif(wthr_day, '') AS wthr_day
    FROM weather_archive
), offered AS (
    SELECT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, nullif(wthr_year, '') AS wthr_year,
           nullif(wthr_month, '') AS wthr_month, nullif(wthr_day, '') AS wthr_day
    FROM weather_feed
)
SELECT wthr_year, wthr_month, wthr_day,
       count(*) FILTER (side = 'stored') AS n_before,
       count(*) FILTER (side = 'offered') AS n_offered,
       count(*) FILTER (side = 'new') AS n_inserted,
       count(*) FILTER (side <> 'offered') AS n_after
FROM (SELECT 'stored' AS side, * FROM stored
      UNION ALL SELECT 'offered', * FROM offered
      UNION ALL SELECT 'new', * FROM (FROM offered EXCEPT FROM stored))
GROUP BY ALL
