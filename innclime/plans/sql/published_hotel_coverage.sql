WITH live AS (
    FROM published
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_id DESC) = 1 AND status <> 'empty'
)
SELECT h.hotel_id, count(msg_key) AS n_keys, count(avg_tmpr_c) AS n_with_temperature,
       count(avg_tmpr_c) / nullif(count(msg_key), 0) AS coverage
FROM hotels h LEFT JOIN live ON starts_with(msg_key, h.hotel_id || '/') GROUP BY ALL
