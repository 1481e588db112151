WITH unmeasured AS (
    SELECT hotel_id, real_date,
           place - row_number() OVER (PARTITION BY hotel_id ORDER BY real_date) AS gap
    FROM (FROM hotels, (SELECT *, row_number() OVER (ORDER BY real_date) AS place FROM listed_dates))
    ANTI JOIN hotel_means USING (hotel_id, real_date)
)
SELECT hotel_id, min(real_date) AS first_date, max(real_date) AS last_date, count(*) AS n_days
FROM unmeasured GROUP BY hotel_id, gap
