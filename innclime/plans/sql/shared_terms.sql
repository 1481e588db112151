-- Terms that the other statements share. This WITH clause is put in front of each of them.
WITH
points AS (
    SELECT lat, lng FROM weather_archive
    UNION SELECT lat, lng FROM weather_feed
    UNION SELECT latitude, longitude FROM hotel_feed
    UNION SELECT coalesce(try_cast(msg_value ->> 'lat' AS DOUBLE), 0),
                 coalesce(try_cast(msg_value ->> 'lng' AS DOUBLE), 0)
          FROM (SELECT CASE WHEN json_valid(msg_value) THEN msg_value END AS msg_value
                FROM weather_messages)
),
-- The textbook geohash: halve the ranges in turn, longitude first.
halved AS (
    SELECT lat, lng,
           list_reduce(
               range(25),
               lambda box, step: CASE
                   WHEN step % 2 = 0 AND lng >= box.west + 180 / 2 ** (step // 2)
                       THEN {west: box.west + 180 / 2 ** (step // 2), south: box.south,
                             bits: box.bits * 2 + 1}
                   WHEN step % 2 = 1 AND lat >= box.south + 90 / 2 ** (step // 2)
                       THEN {west: box.west, south: box.south + 90 / 2 ** (step // 2),
                             bits: box.bits * 2 + 1}
                   ELSE {west: box.west, south: box.south, bits: box.bits * 2} END,
               {west: -180::DOUBLE, south: -90::DOUBLE, bits: 0::BIGINT}
           ).bits AS bits
    FROM points WHERE isfinite(lat + lng) AND abs(lat) <= 90 AND abs(lng) <= 180
),
geohashes AS (
    SELECT lat, lng, cell5, left(cell5, 4) AS cell
    FROM (SELECT lat, lng,
                 array_to_string([substr('0123456789bcdefghjkmnpqrstuvwxyz', (bits >> s & 31) + 1, 1)
                                  FOR s IN [20, 15, 10, 5, 0]], '') AS cell5
          FROM halved)
),
archive AS (
    SELECT w.*, g.cell, g.cell5,
           if(isfinite(avg_tmpr_c), avg_tmpr_c, NULL) AS c,
           if(isfinite(avg_tmpr_c) AND isfinite(avg_tmpr_f), avg_tmpr_f, NULL) AS f,
           if(regexp_full_match(wthr_date, '\d{4}-\d\d-\d\d'), try_cast(wthr_date AS DATE), NULL)
               AS real_date
    FROM weather_archive w LEFT JOIN geohashes g ON w.lat = g.lat AND w.lng = g.lng
),
feed AS (
    SELECT w.*, g.cell, epoch_us(arrived_at) AS us,
           if(isfinite(avg_tmpr_c), avg_tmpr_c, NULL) AS c,
           if(isfinite(avg_tmpr_c) AND isfinite(avg_tmpr_f), avg_tmpr_f, NULL) AS f
    FROM weather_feed w LEFT JOIN geohashes g ON w.lat = g.lat AND w.lng = g.lng
),
cell_days AS (
    SELECT cell, real_date, count(*) AS n, avg(c) AS c FROM archive
    WHERE cell IS NOT NULL AND real_date IS NOT NULL AND c IS NOT NULL GROUP BY ALL
),
hotels AS (
    SELECT * FROM hotel_feed QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY msg_id) = 1
),
hotel_means AS (
    SELECT hotel_id, real_date, n, c FROM hotels JOIN cell_days ON geohash = cell
),
day_records AS (SELECT * FROM day_feed WHERE msg_key = 'dummy'),
listed_texts AS (SELECT DISTINCT wthr_date FROM day_records),
listed_dates AS (
    SELECT DISTINCT try_cast(wthr_date AS DATE) AS real_date FROM day_records
    WHERE regexp_full_match(wthr_date, '\d{4}-\d\d-\d\d')
      AND try_cast(wthr_date AS DATE) IS NOT NULL
),
-- The arrival window of ten days is 864000000000 microseconds.
all_pairs AS (
    SELECT h.msg_id AS hotel_msg_id, d.msg_id AS day_msg_id, hotel_id, geohash, wthr_date,
           greatest(epoch_us(h.arrived_at), epoch_us(d.arrived_at)) AS us,
           abs(epoch_us(h.arrived_at) - epoch_us(d.arrived_at)) <= 864000000000 AS timely
    FROM hotel_feed h, day_records d
),
timely_matches AS (
    SELECT p.*, w.msg_id AS weather_msg_id, w.us AS weather_us, w.avg_tmpr_c, w.c
    FROM all_pairs p LEFT JOIN feed w
      ON w.cell = p.geohash AND w.wthr_date IS NOT DISTINCT FROM p.wthr_date
     AND abs(w.us - p.us) <= 864000000000
    WHERE p.timely
),
wire_fields AS (
    SELECT topic, name, json_type
    FROM (VALUES
        (['hotel', 'published'], ['Id'], ['BIGINT', 'UBIGINT']),
        (['hotel', 'published'], ['Name', 'Country', 'City', 'Address', 'GeoHash'], ['VARCHAR']),
        (['hotel', 'published'], ['Latitude', 'Longitude'], ['BIGINT', 'UBIGINT', 'DOUBLE']),
        (['weather'], ['lng', 'lat'], ['BIGINT', 'UBIGINT', 'DOUBLE']),
        (['weather', 'published'], ['avg_tmpr_f', 'avg_tmpr_c'], ['BIGINT', 'UBIGINT', 'DOUBLE']),
        (['weather', 'day', 'published'], ['wthr_date', 'year', 'month', 'day'], ['VARCHAR'])
    ) formats(topics, names, types),
    unnest(topics) a(topic), unnest(names) b(name), unnest(types || ['NULL']) c(json_type)
),
parsed AS (
    SELECT *, if(json_valid(msg_value), msg_value, 'null')::JSON AS doc
    FROM (SELECT 'weather' AS topic, * FROM weather_messages
          UNION ALL BY NAME SELECT 'hotel' AS topic, * FROM hotel_messages
          UNION ALL BY NAME SELECT 'day' AS topic, * FROM day_messages
          UNION ALL BY NAME SELECT 'published' AS topic, * FROM published_messages)
),
misfits AS (
    SELECT DISTINCT topic, msg_id
    FROM (SELECT topic, msg_id, doc, unnest(json_keys(doc)) AS name FROM parsed) m
    WHERE NOT EXISTS (SELECT 1 FROM wire_fields f
                      WHERE f.topic = m.topic AND f.name = m.name
                        AND f.json_type = json_type(m.doc, '/' || m.name))
       OR (name = 'Id' AND (doc ->> 'Id') IS NOT NULL AND try_cast(doc ->> 'Id' AS BIGINT) IS NULL)
),
messages AS (
    SELECT topic, msg_id, arrived_at, epoch_us(arrived_at) AS us, msg_partition, msg_key, msg_value,
           status,
           (doc ->> 'Id')::BIGINT AS hotel_id, doc ->> 'Name' AS hotel_name,
           doc ->> 'Country' AS country, doc ->> 'City' AS city, doc ->> 'Address' AS address,
           (doc ->> 'Latitude')::DOUBLE AS latitude, (doc ->> 'Longitude')::DOUBLE AS longitude,
           doc ->> 'GeoHash' AS geohash,
           (doc ->> 'lng')::DOUBLE AS lng, (doc ->> 'lat')::DOUBLE AS lat,
           (doc ->> 'avg_tmpr_f')::DOUBLE AS avg_tmpr_f,
           (doc ->> 'avg_tmpr_c')::DOUBLE AS avg_tmpr_c,
           doc ->> 'wthr_date' AS wthr_date, doc ->> 'year' AS wthr_year,
           doc ->> 'month' AS wthr_month, doc ->> 'day' AS wthr_day
    FROM (SELECT * REPLACE (if(status = 'ok', doc, NULL) AS doc)
          FROM (SELECT p.*,
                       CASE WHEN msg_value IS NULL THEN 'empty'
                            WHEN json_type(doc) <> 'OBJECT' OR x.msg_id IS NOT NULL THEN 'malformed'
                            ELSE 'ok' END AS status
                FROM parsed p LEFT JOIN misfits x ON p.topic = x.topic AND p.msg_id = x.msg_id))
),
sent_hotels AS (
    SELECT msg_id, us, coalesce(hotel_id, 0) AS hotel_id, hotel_name, country, city, address,
           coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude, geohash
    FROM messages WHERE topic = 'hotel' AND status = 'ok'
),
sent_readings AS (
    SELECT w.*, g.cell
    FROM (SELECT msg_id, us, coalesce(m.lng, 0) AS lng, coalesce(m.lat, 0) AS lat,
                 coalesce(m.avg_tmpr_f, 0) AS avg_tmpr_f, coalesce(m.avg_tmpr_c, 0) AS avg_tmpr_c,
                 wthr_date, wthr_year, wthr_month, wthr_day,
                 (4 - list_count([m.lng, m.lat, m.avg_tmpr_f, m.avg_tmpr_c]))::INT AS n_defaulted
          FROM messages m WHERE topic = 'weather' AND status = 'ok') w
    LEFT JOIN geohashes g ON w.lat = g.lat AND w.lng = g.lng
),
published AS (SELECT * FROM messages WHERE topic = 'published'),
-- Where the cells of hotels and readings lie on the grid of 1024 by 1024.
grid AS (
    SELECT cell,
           list_sum([(bits >> (2 * i) & 1) << i FOR i IN range(10)])::INT AS y,
           list_sum([(bits >> (2 * i + 1) & 1) << i FOR i IN range(10)])::INT AS x
    FROM (SELECT cell,
                 list_sum([(instr('0123456789bcdefghjkmnpqrstuvwxyz', cell[i]) - 1) * 32 ** (4 - i)
                           FOR i IN [1, 2, 3, 4]])::BIGINT AS bits
          FROM (SELECT cell FROM geohashes UNION SELECT geohash FROM hotel_feed)
          WHERE regexp_full_match(cell, '[0-9b-hjkmnp-z]{4}'))
),
touching AS (FROM range(-1, 2) a(dy), range(-1, 2) b(dx) WHERE dy <> 0 OR dx <> 0),
distances AS (
    SELECT hotel_id, geohash, lat, lng, cell,
           2 * 6371 * asin(sqrt(least(1,
               sin(radians(lat - latitude) / 2) ** 2
               + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lng - longitude) / 2) ** 2
           ))) AS km
    FROM (FROM hotels SEMI JOIN geohashes ON lat = latitude AND lng = longitude),
         (SELECT DISTINCT lat, lng, cell FROM archive WHERE cell IS NOT NULL AND c IS NOT NULL)
)
