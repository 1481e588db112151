WITH heard AS (
    SELECT cell, arrived_at AS silent_from,
           lead(arrived_at) OVER (PARTITION BY cell ORDER BY arrived_at) AS silent_until
    FROM feed WHERE c IS NOT NULL
), watched AS (
    SELECT geohash AS cell, count(DISTINCT hotel_id) AS n_hotels FROM hotel_feed GROUP BY ALL
)
SELECT cell, silent_from, silent_until, n_hotels FROM heard JOIN watched USING (cell)
WHERE coalesce(epoch_us(silent_until), (SELECT max(us) FROM feed)) - epoch_us(silent_from)
      > 86400000000
