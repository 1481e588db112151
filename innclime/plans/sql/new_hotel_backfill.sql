WITH newcomers AS (
    FROM sent_hotels WHERE hotel_id NOT IN (SELECT hotel_id FROM hotel_feed)
    QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY msg_id) = 1
)
SELECT hotel_id, hotel_name, geohash, p.wthr_date, count(c) AS n, avg(c) AS avg_tmpr_c
FROM (FROM newcomers, listed_texts) p LEFT JOIN archive w
  ON w.cell = p.geohash AND w.wthr_date IS NOT DISTINCT FROM p.wthr_date
GROUP BY ALL
