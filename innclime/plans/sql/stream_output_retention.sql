SELECT msg_key, msg_id, arrived_at, msg_value, count(*) OVER () AS n_stored
FROM (SELECT *, max(epoch_us(arrived_at)) OVER () - epoch_us(arrived_at) AS age_us
      FROM published_messages
      QUALIFY msg_id = max(msg_id) OVER (PARTITION BY msg_key))
WHERE msg_value IS NOT NULL OR age_us <= 70000000
