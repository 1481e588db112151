WITH hotel_days AS (
    SELECT nullif(lower(trim(country, ' ')), '') AS land, nullif(lower(trim(city, ' ')), '') AS town,
           real_date, c
    FROM (FROM hotels, listed_dates) LEFT JOIN hotel_means USING (hotel_id, real_date)
)
SELECT level, if(level = 'world', NULL, land) AS country, if(level = 'city', town, NULL) AS city,
       real_date AS wthr_date, count(*) AS n_hotels, count(c) AS n_measured, avg(c) AS avg_tmpr_c
FROM hotel_days, unnest(['city', 'country', 'world']) levels(level) GROUP BY ALL
