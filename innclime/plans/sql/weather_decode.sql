SELECT m.msg_id, if(m.status = 'ok' AND w.cell IS NULL, 'out_of_range', m.status) AS status,
       w.lng, w.lat, w.avg_tmpr_f, w.avg_tmpr_c,
       w.wthr_date, w.wthr_year, w.wthr_month, w.wthr_day, w.n_defaulted
FROM messages m LEFT JOIN sent_readings w USING (msg_id) WHERE topic = 'weather'
