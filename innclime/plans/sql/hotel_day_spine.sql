SELECT h.msg_id AS hotel_msg_id, d.msg_id AS day_msg_id,
       hotel_id, hotel_name, country, city, address, latitude, longitude, geohash,
       wthr_date, wthr_year, wthr_month, wthr_day,
       NULL::DOUBLE AS avg_tmpr_f, NULL::DOUBLE AS avg_tmpr_c,
       coalesce(geohash, 'null') || '/' || coalesce(wthr_date, 'null') AS cell_key,
       hotel_id || '/' || coalesce(wthr_date, 'null') AS hotel_key
FROM hotel_feed h, day_records d
