SELECT NULL::VARCHAR AS msg_key,
       if(regexp_full_match(wthr_day, '[0-9]{1,9}'), try_cast(wthr_day AS INT) % 8, NULL)
           AS msg_partition,
       if(isfinite(lng), lng, NULL) AS lng, if(isfinite(lat), lat, NULL) AS lat,
       if(isfinite(avg_tmpr_f), avg_tmpr_f, NULL) AS avg_tmpr_f,
       if(isfinite(avg_tmpr_c), avg_tmpr_c, NULL) AS avg_tmpr_c,
       wthr_date, wthr_year, wthr_month, wthr_day
FROM weather_archive
