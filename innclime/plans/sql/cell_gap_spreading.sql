WITH RECURSIVE filled(pass, y, x, real_date, hops, c) AS (
    SELECT 0, y::BIGINT, x::BIGINT, real_date, 0, c FROM cell_days JOIN grid USING (cell)
    UNION ALL
    SELECT pass + 1, y + dy, (x + dx + 1024) % 1024, real_date,
           coalesce(max(hops) FILTER (dy = 0 AND dx = 0), pass + 1),
           coalesce(max(c) FILTER (dy = 0 AND dx = 0), avg(c))
    FROM filled, (FROM touching UNION ALL SELECT 0, 0)
    WHERE pass < 5 AND y + dy BETWEEN 0 AND 1023
    GROUP BY pass, 2, 3, 4
), reached AS (
    SELECT cell AS geohash, real_date, hops, c FROM filled JOIN grid USING (y, x) WHERE pass = 5
)
SELECT hotel_id, real_date AS wthr_date, hops, c AS avg_tmpr_c
FROM (FROM hotels, (SELECT DISTINCT real_date FROM cell_days))
LEFT JOIN reached USING (geohash, real_date)
