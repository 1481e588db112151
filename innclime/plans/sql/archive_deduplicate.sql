SELECT *, count(*) OVER (PARTITION BY lat, lng, wthr_date) AS n_versions
FROM (SELECT *, count(*) AS n_copies FROM weather_archive GROUP BY ALL)
