WITH steps AS (
    SELECT *, lag(avg_tmpr_c) OVER in_order AS previous, row_number() OVER in_order AS place
    FROM published WHERE status = 'ok' WINDOW in_order AS (PARTITION BY msg_key ORDER BY msg_id)
)
SELECT msg_key, count(*) AS n_records,
       count(*) FILTER (place > 1 AND avg_tmpr_c IS DISTINCT FROM previous) AS n_changes,
       first(avg_tmpr_c ORDER BY place) AS first_tmpr_c,
       last(avg_tmpr_c ORDER BY place) AS last_tmpr_c,
       max(abs(avg_tmpr_c - previous)) AS max_step_c,
       arg_max(arrived_at, place) FILTER (place = 1 OR avg_tmpr_c IS DISTINCT FROM previous)
           AS settled_at
FROM steps GROUP BY ALL HAVING count(*) > 1
