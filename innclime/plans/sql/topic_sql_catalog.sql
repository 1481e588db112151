SELECT CASE topic WHEN 'day' THEN 'days' WHEN 'published' THEN 'output' ELSE topic END AS topic,
       if(regexp_full_match(wthr_date, '\d{4}-\d\d-\d\d'), try_cast(wthr_date AS DATE), NULL)
           AS calendar_date,
       count(*) AS n_rows, count(DISTINCT hotel_id) AS n_hotels,
       count(*) FILTER (isfinite(avg_tmpr_c)) AS n_measured,
       avg(avg_tmpr_c) FILTER (isfinite(avg_tmpr_c)) AS avg_tmpr_c
FROM messages WHERE status = 'ok' AND topic <> 'hotel' GROUP BY 1, 2
