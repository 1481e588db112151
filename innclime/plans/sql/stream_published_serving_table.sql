SELECT msg_key, msg_id, hotel_id, hotel_name, wthr_date, avg_tmpr_f, avg_tmpr_c
FROM published WHERE status <> 'malformed'
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_id DESC) = 1 AND status = 'ok'
