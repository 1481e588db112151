SELECT hotel_id, p.wthr_date, count(c) AS n, avg(f) AS avg_tmpr_f, avg(c) AS avg_tmpr_c,
       max(w.arrived_at) AS last_arrived_at
FROM (FROM hotels, listed_texts) p LEFT JOIN feed w
  ON w.cell = p.geohash AND w.wthr_date IS NOT DISTINCT FROM p.wthr_date AND c IS NOT NULL
GROUP BY ALL
