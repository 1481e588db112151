WITH RECURSIVE traits AS (
    SELECT DISTINCT hotel_id, latitude, longitude, nullif(lower(trim(hotel_name, ' ')), '') AS name,
           nullif(lower(trim(geohash, ' ')), '') AS cell
    FROM hotel_feed
), links AS (
    SELECT a.hotel_id AS a, b.hotel_id AS b FROM traits a JOIN traits b USING (latitude, longitude)
    WHERE isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
      AND (latitude <> 0 OR longitude <> 0)
    UNION SELECT a.hotel_id, b.hotel_id FROM traits a JOIN traits b USING (name, cell)
), reached(hotel_id, other) AS (
    SELECT hotel_id, hotel_id FROM hotels
    UNION SELECT hotel_id, b FROM reached JOIN links ON a = other
)
SELECT hotel_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
