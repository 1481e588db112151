SELECT msg_id, msg_key, hotel_id, hotel_name, country, city, address, latitude, longitude, geohash,
       if(regexp_full_match(wthr_date, '\d{4}-\d\d-\d\d'), try_cast(wthr_date AS DATE), NULL)
           AS wthr_date,
       wthr_year, wthr_month, wthr_day, avg_tmpr_f, avg_tmpr_c
FROM published WHERE status = 'ok'
