WITH matches AS (
    SELECT e.msg_id AS hotel_msg_id, hotel_id, e.wthr_date, e.arrived_at AS opened_at,
           w.arrived_at, w.msg_id, c
    FROM (FROM hotel_feed, listed_texts) e LEFT JOIN feed w
      ON w.cell = e.geohash AND w.wthr_date IS NOT DISTINCT FROM e.wthr_date AND c IS NOT NULL
     AND abs(w.us - epoch_us(e.arrived_at)) <= 864000000000
)
SELECT hotel_msg_id, hotel_id, wthr_date, count(*) OVER so_far AS n, avg(c) OVER so_far AS avg_tmpr_c,
       greatest(arrived_at, opened_at) AS emitted_at
FROM matches WHERE c IS NOT NULL
WINDOW so_far AS (PARTITION BY hotel_msg_id, wthr_date ORDER BY arrived_at, msg_id)
UNION ALL
SELECT hotel_msg_id, hotel_id, wthr_date, 0, NULL, opened_at
FROM matches GROUP BY hotel_msg_id, hotel_id, wthr_date, opened_at
HAVING count(*) FILTER (arrived_at <= opened_at) = 0
