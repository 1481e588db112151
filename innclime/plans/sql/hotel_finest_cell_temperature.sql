WITH levels AS (
    SELECT left(cell5, size) AS cell, real_date, count(*) AS n, avg(c) AS c
    FROM archive, range(3, 6) sizes(size) WHERE c IS NOT NULL GROUP BY 1, 2
), found AS (
    SELECT hotel_id, l.*
    FROM (FROM hotels JOIN geohashes ON lat = latitude AND lng = longitude, range(3, 6) sizes(size)) h
    JOIN levels l ON l.cell = left(h.cell5, size)
    QUALIFY row_number() OVER (PARTITION BY hotel_id, real_date ORDER BY size DESC) = 1
)
SELECT hotel_id, real_date AS wthr_date, cell, coalesce(n, 0) AS n, c AS avg_tmpr_c
FROM (FROM hotels, listed_dates) LEFT JOIN found USING (hotel_id, real_date)
