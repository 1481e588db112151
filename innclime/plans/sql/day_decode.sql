SELECT msg_id,
       CASE WHEN m.status <> 'ok' THEN m.status
            WHEN msg_key IS DISTINCT FROM 'dummy' THEN 'wrong_key'
            WHEN msg_id > min(msg_id) OVER (PARTITION BY m.status, msg_key, wthr_date) THEN 'repeat'
            ELSE 'ok' END AS status,
       wthr_date, wthr_year, wthr_month, wthr_day
FROM messages m WHERE topic = 'day'
