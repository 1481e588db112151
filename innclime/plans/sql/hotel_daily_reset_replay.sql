SELECT hotel_id || '/' || coalesce(p.wthr_date, 'null') AS msg_key, 2 AS run_number,
       count(c) AS n, avg(c) AS avg_tmpr_c
FROM all_pairs p LEFT JOIN feed w
  ON w.cell = p.geohash AND coalesce(w.wthr_date, 'null') = coalesce(p.wthr_date, 'null')
 AND abs(w.us - p.us) <= 864000000000
WHERE timely GROUP BY 1
