select series_key, max(time_period) as last_rate_date from observations
where obs_status = 'A' and obs_value is not null group by all
