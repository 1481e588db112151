WITH months AS (
    SELECT lower(trim(country, ' ')) AS country, date_trunc('month', real_date)::DATE AS month_start,
           hotel_id, hotel_name, count(*) AS n, avg(c) AS avg_tmpr_c
    FROM hotels JOIN archive ON cell = geohash
    WHERE c IS NOT NULL AND real_date IS NOT NULL AND trim(country, ' ') <> '' GROUP BY 1, 2, 3, 4
)
SELECT country, month_start,
       (row_number() OVER (PARTITION BY country, month_start
                           ORDER BY round(avg_tmpr_c, 6) DESC, hotel_id))::INT AS place,
       hotel_id, hotel_name, n, avg_tmpr_c
FROM months QUALIFY place <= 10
