SELECT hotel_msg_id, day_msg_id, hotel_id, geohash, wthr_date, make_timestamptz(us) AS paired_at
FROM all_pairs WHERE timely
