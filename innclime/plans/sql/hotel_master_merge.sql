WITH newest AS (
    SELECT side, hotel_id,
           arg_max(struct_pack(hotel_name, country, city, address, latitude, longitude, geohash),
                   msg_id) AS hotel
    FROM (SELECT 'stored' AS side, * FROM hotel_feed
          UNION ALL BY NAME SELECT 'sent' AS side, * FROM sent_hotels)
    GROUP BY ALL
)
SELECT hotel_id, unnest(coalesce(s.hotel, t.hotel)),
       CASE WHEN t.side IS NULL THEN 'insert' WHEN s.side IS NULL THEN 'keep'
            WHEN s.hotel IS NOT DISTINCT FROM t.hotel THEN 'same' ELSE 'update' END AS action,
       s.side IS NOT NULL AND t.side IS NOT NULL
           AND s.hotel.geohash IS DISTINCT FROM t.hotel.geohash AS moved
FROM (FROM newest WHERE side = 'stored') t
FULL JOIN (FROM newest WHERE side = 'sent') s USING (hotel_id)
