SELECT cell, outcome, count(*) AS n_readings, count(DISTINCT wthr_date) AS n_dates
FROM (SELECT cell, wthr_date,
             CASE WHEN cell IS NULL THEN 'no_cell'
                  WHEN NOT EXISTS (FROM hotel_feed WHERE geohash = w.cell) THEN 'no_hotel'
                  WHEN NOT EXISTS (FROM day_records d
                                   WHERE d.wthr_date IS NOT DISTINCT FROM w.wthr_date)
                      THEN 'unlisted_date'
                  WHEN c IS NULL THEN 'no_temperature' ELSE 'used' END AS outcome
      FROM archive w)
GROUP BY ALL
