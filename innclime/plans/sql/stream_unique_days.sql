SELECT DISTINCT 'dummy' AS msg_key, wthr_date, wthr_year, wthr_month, wthr_day FROM weather_feed
