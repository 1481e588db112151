SELECT p.hotel_id, p.real_date AS wthr_date,
       if(a.real_date = p.real_date, a.c,
          a.c + (b.c - a.c) * (p.real_date - a.real_date) / nullif(b.real_date - a.real_date, 0))
           AS avg_tmpr_c,
       CASE WHEN a.real_date = p.real_date THEN 'measured'
            WHEN a.c IS NOT NULL AND b.c IS NOT NULL THEN 'interpolated' ELSE 'none' END AS origin
FROM (FROM hotels, listed_dates) p
ASOF LEFT JOIN hotel_means a ON a.hotel_id = p.hotel_id AND a.real_date <= p.real_date
ASOF LEFT JOIN hotel_means b ON b.hotel_id = p.hotel_id AND b.real_date >= p.real_date
