SELECT destination, wthr_year, wthr_month, wthr_day, count(*) AS n_rows,
       count(DISTINCT msg_id) AS n_messages, avg(avg_tmpr_c) AS avg_tmpr_c
FROM (SELECT 'archive' AS destination, msg_id, avg_tmpr_c, nullif(wthr_year, '') AS wthr_year,
             nullif(wthr_month, '') AS wthr_month, nullif(wthr_day, '') AS wthr_day
      FROM sent_readings WHERE cell IS NOT NULL
      UNION ALL BY NAME
      SELECT 'out_of_range' AS destination, msg_id FROM sent_readings WHERE cell IS NULL
      UNION ALL BY NAME
      SELECT status AS destination, msg_id FROM messages
      WHERE topic = 'weather' AND status = 'malformed')
GROUP BY ALL
