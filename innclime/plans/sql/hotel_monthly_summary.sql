SELECT hotel_id, date_trunc('month', real_date)::DATE AS month_start, count(*) AS n_days,
       count(c) AS n_measured, avg(c) AS avg_tmpr_c, min(c) AS min_tmpr_c, max(c) AS max_tmpr_c
FROM (FROM hotels, listed_dates) LEFT JOIN hotel_means USING (hotel_id, real_date) GROUP BY ALL
