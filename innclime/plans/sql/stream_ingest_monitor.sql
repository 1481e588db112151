SELECT *, n_messages / sum(n_messages) OVER (PARTITION BY hour_start) AS share
FROM (SELECT make_timestamptz(us // 3600000000 * 3600000000) AS hour_start, msg_partition,
             count(*) AS n_messages, count(*) FILTER (status = 'empty') AS n_empty,
             count(*) FILTER (status = 'malformed') AS n_malformed,
             coalesce(sum(strlen(msg_value)), 0)::BIGINT AS n_bytes, max(msg_id) AS last_msg_id
      FROM messages WHERE topic = 'weather' GROUP BY ALL)
