SELECT msg_id, hotel_id, geohash, cell AS computed_geohash,
       CASE WHEN cell IS NULL THEN 'no_coordinates'
            WHEN coalesce(trim(geohash, ' '), '') = '' THEN 'missing'
            WHEN geohash = cell THEN 'ok'
            WHEN starts_with(lower(trim(geohash, ' ')), cell)
              OR starts_with(cell, lower(trim(geohash, ' '))) THEN 'badly_written'
            ELSE 'wrong_cell' END AS status,
       coalesce(cell, geohash) AS repaired_geohash
FROM hotel_feed LEFT JOIN geohashes ON lat = latitude AND lng = longitude
