SELECT today.hotel_id, today.real_date AS wthr_date, today.c AS avg_tmpr_c,
       count(*) AS n_week_days, avg(week.c) AS week_tmpr_c,
       today.c - max(week.c) FILTER (week.real_date = today.real_date - 1) AS change_c
FROM hotel_means today JOIN hotel_means week
  ON week.hotel_id = today.hotel_id AND today.real_date - week.real_date BETWEEN 0 AND 6
GROUP BY 1, 2, 3
