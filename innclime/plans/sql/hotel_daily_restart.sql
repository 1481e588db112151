SELECT hotel_id, wthr_date,
       if(bool_or(us < stop), count(c) FILTER (us < stop AND weather_us < stop), NULL) AS n_at_stop,
       count(c) AS n, avg(c) AS avg_tmpr_c
FROM timely_matches, (SELECT epoch_us(TIMESTAMP '2023-02-10 00:00:00') AS stop)
GROUP BY hotel_id, wthr_date
