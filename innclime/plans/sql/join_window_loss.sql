WITH dates AS (
    SELECT hotel_id, count(*) AS n_dates, count(*) FILTER (NOT kept) AS n_dates_lost
    FROM (SELECT hotel_id, wthr_date, bool_or(timely) AS kept FROM all_pairs GROUP BY ALL)
    GROUP BY ALL
), matches AS (
    SELECT hotel_id, count(*) AS n_matches,
           count(*) FILTER (NOT timely OR abs(w.us - p.us) > 864000000000) AS n_matches_lost
    FROM all_pairs p JOIN feed w
      ON w.cell = p.geohash AND w.wthr_date IS NOT DISTINCT FROM p.wthr_date AND c IS NOT NULL
    GROUP BY ALL
)
SELECT hotel_id, coalesce(n_dates, 0) AS n_dates, coalesce(n_dates_lost, 0) AS n_dates_lost,
       coalesce(n_matches, 0) AS n_matches, coalesce(n_matches_lost, 0) AS n_matches_lost
FROM hotels LEFT JOIN dates USING (hotel_id) LEFT JOIN matches USING (hotel_id)
