SELECT hotel_msg_id, day_msg_id, weather_msg_id, hotel_id, wthr_date, avg_tmpr_c FROM timely_matches
