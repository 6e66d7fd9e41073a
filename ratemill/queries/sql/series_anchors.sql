select currency, series_key, max(time_period) as asof_date from observations where obs_value is not null group by all
