SELECT hotel_msg_id, day_msg_id, w.msg_id AS weather_msg_id, hotel_id, p.wthr_date,
       avg_tmpr_f, avg_tmpr_c
FROM all_pairs p LEFT JOIN feed w
  ON w.cell = p.geohash AND w.wthr_date IS NOT DISTINCT FROM p.wthr_date
