WITH readings AS (
    SELECT g.cell, wthr_date, if(isfinite(avg_tmpr_f), avg_tmpr_f, 0) AS f,
           if(isfinite(avg_tmpr_c), avg_tmpr_c, 0) AS c
    FROM weather_archive w JOIN geohashes g
      ON g.lat = if(isfinite(w.lat), w.lat, 0) AND g.lng = if(isfinite(w.lng), w.lng, 0)
), days AS (
    SELECT DISTINCT wthr_date, wthr_year, wthr_month, wthr_day FROM weather_archive
), means AS (
    SELECT hotel_id, p.wthr_date, avg(f) AS avg_tmpr_f, avg(c) AS avg_tmpr_c, count(c) AS n
    FROM (FROM sent_hotels, days) p LEFT JOIN readings w
      ON w.cell = p.geohash AND w.wthr_date IS NOT DISTINCT FROM p.wthr_date
    GROUP BY ALL
), first_sent AS (
    FROM sent_hotels QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY msg_id) = 1
)
SELECT hotel_id, hotel_name, geohash, wthr_date,
       if(regexp_full_match(wthr_date, '\d{4}-\d\d-\d\d'), try_cast(wthr_date AS DATE), NULL)
           AS calendar_date,
       avg_tmpr_f, avg_tmpr_c, n
FROM means JOIN first_sent USING (hotel_id)
