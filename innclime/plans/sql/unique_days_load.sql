SELECT 'dummy' AS msg_key, *, count(*) OVER () AS n_loaded
FROM (SELECT DISTINCT wthr_date, wthr_year, wthr_month, wthr_day FROM weather_archive)
