WITH pairs AS (
    SELECT h.* REPLACE (greatest(h.us, d.us) AS us), d.msg_id AS day_msg_id,
           d.wthr_date, d.wthr_year, d.wthr_month, d.wthr_day
    FROM sent_hotels h JOIN messages d ON abs(h.us - d.us) <= 864000000000
    WHERE d.topic = 'day' AND d.status = 'ok' AND d.msg_key = 'dummy'
), earliest AS (
    FROM pairs
    QUALIFY row_number() OVER (PARTITION BY hotel_id, wthr_date ORDER BY us, msg_id, day_msg_id) = 1
), means AS (
    SELECT hotel_id, p.wthr_date, avg(w.avg_tmpr_f) AS avg_tmpr_f, avg(w.avg_tmpr_c) AS avg_tmpr_c,
           count(w.msg_id) AS n
    FROM pairs p LEFT JOIN sent_readings w
      ON w.cell = p.geohash AND w.wthr_date IS NOT DISTINCT FROM p.wthr_date
     AND abs(w.us - p.us) <= 864000000000
    GROUP BY ALL
)
SELECT e.hotel_id || '/' || coalesce(e.wthr_date, 'null') AS msg_key,
       e.* EXCLUDE (msg_id, day_msg_id, us), avg_tmpr_f, avg_tmpr_c, n
FROM earliest e JOIN means m
  ON m.hotel_id = e.hotel_id AND m.wthr_date IS NOT DISTINCT FROM e.wthr_date
