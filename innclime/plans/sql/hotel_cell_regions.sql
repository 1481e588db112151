WITH RECURSIVE cells AS (
    SELECT cell, y, x, count(*) AS n_hotels FROM hotels JOIN grid ON cell = geohash GROUP BY ALL
), links AS (
    SELECT a.cell AS a, b.cell AS b
    FROM (FROM cells, touching) a JOIN cells b ON b.y = a.y + dy AND b.x = (a.x + dx + 1024) % 1024
), reached(cell, other) AS (
    SELECT cell, cell FROM cells UNION SELECT cell, b FROM reached JOIN links ON a = other
)
SELECT r.cell, min(other) AS region, own.n_hotels, count(*) AS region_cells,
       sum(member.n_hotels)::BIGINT AS region_hotels
FROM reached r JOIN cells own ON own.cell = r.cell JOIN cells member ON member.cell = r.other
GROUP BY ALL
