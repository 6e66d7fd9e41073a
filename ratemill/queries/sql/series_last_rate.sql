select series_key, s.currency, time_period as last_rate_date, obs_value as last_rate_value
from {{active_series}} s left join (
    from observations where obs_status = 'A' and obs_value is not null
    qualify row_number() over (partition by series_key order by time_period desc, rate_daily_id desc) = 1
) using (series_key)
