SELECT *, CASE WHEN n_listed = 0 THEN 'unlisted' WHEN n_readings = 0 THEN 'no_weather'
               WHEN n_listed > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM (SELECT wthr_date, count(*) FILTER (msg_id IS NULL) AS n_readings,
             count(msg_id) FILTER (msg_key = 'dummy') AS n_listed,
             count(msg_id) FILTER (msg_key IS DISTINCT FROM 'dummy') AS n_wrong_key
      FROM (FROM weather_archive UNION ALL BY NAME FROM day_feed) GROUP BY ALL)
