WITH means AS (
    SELECT hotel_id, p.wthr_date, avg(f) AS avg_tmpr_f, avg(c) AS avg_tmpr_c, count(c) AS n
    FROM all_pairs p LEFT JOIN archive w
      ON w.cell = p.geohash AND w.wthr_date IS NOT DISTINCT FROM p.wthr_date
    GROUP BY ALL
), days AS (
    FROM day_records QUALIFY row_number() OVER (PARTITION BY wthr_date ORDER BY msg_id) = 1
)
SELECT hotel_id, hotel_name, country, city, address, latitude, longitude, geohash,
       d.wthr_date, wthr_year, wthr_month, wthr_day, avg_tmpr_f, avg_tmpr_c, n
FROM means m JOIN hotels USING (hotel_id) JOIN days d ON d.wthr_date IS NOT DISTINCT FROM m.wthr_date
