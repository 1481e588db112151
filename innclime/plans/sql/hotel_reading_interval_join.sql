SELECT h.msg_id AS hotel_msg_id, w.msg_id AS weather_msg_id, hotel_id, cell, wthr_date, avg_tmpr_c,
       w.us - epoch_us(h.arrived_at) AS lag_us
FROM hotel_feed h JOIN feed w
  ON w.cell = h.geohash AND abs(w.us - epoch_us(h.arrived_at)) <= 864000000000
