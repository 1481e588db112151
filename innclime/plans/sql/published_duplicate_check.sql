SELECT hotel_id, hotel_name,
       if(regexp_full_match(wthr_date, '\d{4}-\d\d-\d\d'), try_cast(wthr_date AS DATE), NULL)
           AS wthr_date,
       count(hotel_id) AS cnt
FROM published WHERE status = 'ok' GROUP BY 1, 2, 3 HAVING cnt > 1
