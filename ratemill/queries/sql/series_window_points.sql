select currency, a.series_key, asof_date,
       arg_max(obs_value, time_period) over (partition by currency, a.series_key) as last_known_rate, time_period,
       obs_value, (asof_date - time_period)::int as age_days
from {{series_anchors}} a join observations using (currency)
where obs_value is not null and age_days between 0 and 89
