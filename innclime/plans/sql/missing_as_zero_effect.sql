SELECT hotel_id, wthr_date, count(*) AS n_readings, count(*) - count(c) AS n_missing,
       avg(coalesce(c, 0)) AS mean_as_zero_c, avg(c) AS mean_skipped_c,
       avg(coalesce(c, 0)) - avg(c) AS bias_c
FROM hotels JOIN archive ON cell = geohash GROUP BY ALL HAVING count(*) > count(c)
