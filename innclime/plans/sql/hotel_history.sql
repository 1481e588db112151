WITH records AS (
    SELECT *, (hotel_name, country, city, address, latitude, longitude, geohash) AS hotel,
           row_number() OVER (PARTITION BY hotel_id ORDER BY arrived_at, msg_id) AS place,
           count(*) OVER (PARTITION BY hotel_id) AS n_all
    FROM hotel_feed
), starts AS (
    FROM records
    QUALIFY place = 1 OR hotel IS DISTINCT FROM lag(hotel) OVER (PARTITION BY hotel_id ORDER BY place)
)
SELECT hotel_id, hotel_name, country, city, address, latitude, longitude, geohash,
       (row_number() OVER in_order)::INT AS version,
       arrived_at AS valid_from, lead(arrived_at) OVER in_order AS valid_to,
       coalesce(lead(place) OVER in_order, n_all + 1) - place AS n_records
FROM starts WINDOW in_order AS (PARTITION BY hotel_id ORDER BY place)
