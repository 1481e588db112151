SELECT * EXCLUDE (msg_partition) FROM weather_feed
WINDOW copies AS (
    PARTITION BY lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, wthr_year, wthr_month, wthr_day
    ORDER BY arrived_at, msg_id
)
QUALIFY coalesce(epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER copies) > 864000000000, true)
