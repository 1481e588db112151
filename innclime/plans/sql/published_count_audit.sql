WITH keys AS (
    SELECT hotel_id, wthr_date, count(*) AS n FROM published WHERE status = 'ok' GROUP BY ALL
), counts AS (
    SELECT count(*) AS n_messages,
           count(*) FILTER (status = 'empty') AS n_deletes,
           count(*) FILTER (status = 'malformed') AS n_malformed,
           count(*) FILTER (status = 'ok') AS n_records,
           (SELECT count(*) FROM (SELECT DISTINCT hotel_id FROM keys)) AS n_hotels,
           (SELECT count(*) FROM (SELECT DISTINCT wthr_date FROM keys)) AS n_dates,
           (SELECT count(*) FROM keys) AS n_keys,
           (SELECT count(*) FROM keys WHERE n > 1) AS n_repeated_keys
    FROM published
)
SELECT *, n_hotels * n_dates AS n_expected, n_expected - n_keys AS n_missing,
       n_records - n_keys AS n_surplus, n_expected + n_repeated_keys = n_records AS balanced
FROM counts
