SELECT *, avg_tmpr_c - median_c AS deviation_c
FROM (SELECT cell, wthr_date, lat, lng, avg_tmpr_c, count(*) OVER peers AS n,
             median(c) OVER peers AS median_c
      FROM archive WHERE cell IS NOT NULL AND c IS NOT NULL
      WINDOW peers AS (PARTITION BY cell, wthr_date))
WHERE n >= 5 AND abs(avg_tmpr_c - median_c) > 10
