WITH days AS (
    SELECT *, real_date - min(real_date) OVER (PARTITION BY cell) AS elapsed FROM cell_days
), lines AS (
    SELECT cell, count(*) AS n_days, min(real_date) AS first_date,
           regr_slope(c, elapsed) AS slope_c_per_day, regr_intercept(c, elapsed) AS start_tmpr_c
    FROM days GROUP BY ALL HAVING count(*) >= 3
)
SELECT lines.*, sqrt(avg((c - start_tmpr_c - slope_c_per_day * elapsed) ** 2)) AS rmse_c
FROM lines JOIN days USING (cell) GROUP BY ALL
