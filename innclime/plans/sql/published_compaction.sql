SELECT msg_key, msg_id, arrived_at, msg_value,
       count(*) OVER (PARTITION BY msg_key) - 1 AS n_superseded
FROM published_messages
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_id DESC) = 1 AND msg_value IS NOT NULL
