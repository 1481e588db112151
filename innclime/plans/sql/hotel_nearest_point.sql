WITH closest AS (
    SELECT hotel_id, lat, lng, km AS distance_km, cell IS NOT DISTINCT FROM geohash AS same_cell
    FROM distances WHERE km <= 50
    QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY round(km, 6), lat, lng) = 1
)
SELECT hotel_id, lat, lng, distance_km, same_cell FROM hotels LEFT JOIN closest USING (hotel_id)
