WITH due AS (
    FROM listed_dates
    WHERE NOT EXISTS (FROM published_messages WHERE ends_with(msg_key, '/' || real_date))
)
SELECT hotel_id, real_date AS wthr_date, coalesce(n, 0) AS n, c AS avg_tmpr_c
FROM (FROM hotels, due) LEFT JOIN hotel_means USING (hotel_id, real_date)
