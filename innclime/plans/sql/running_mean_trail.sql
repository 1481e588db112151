SELECT msg_id, cell, wthr_date, count(c) OVER so_far AS n,
       avg(f) OVER so_far AS running_tmpr_f, avg(c) OVER so_far AS running_tmpr_c
FROM feed WHERE cell IS NOT NULL
WINDOW so_far AS (PARTITION BY cell, wthr_date ORDER BY msg_id)
