SELECT msg_id, coalesce(f, c / 0.5556::DOUBLE + 32) AS avg_tmpr_f,
       coalesce(c, (f - 32) * 0.5556::DOUBLE) AS avg_tmpr_c,
       CASE WHEN f IS NULL AND c IS NULL THEN 'missing'
            WHEN f IS NULL THEN 'filled_f' WHEN c IS NULL THEN 'filled_c'
            WHEN abs(f - (c / 0.5556::DOUBLE + 32)) > 1 THEN 'mismatch' ELSE 'ok' END AS status
FROM (SELECT msg_id, c, if(isfinite(avg_tmpr_f), avg_tmpr_f, NULL) AS f FROM feed)
