SELECT hotel_id, hotel_name, country, city, address, latitude, longitude, geohash,
       msg_id AS first_msg_id, n_records, n_variants, n_geohashes
FROM hotels JOIN (
    SELECT hotel_id, count(*) AS n_records, count(DISTINCT geohash) AS n_geohashes,
           count(DISTINCT (hotel_name, country, city, address, latitude, longitude, geohash))
               AS n_variants
    FROM hotel_feed GROUP BY ALL
) USING (hotel_id)
