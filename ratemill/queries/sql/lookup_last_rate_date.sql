select r.series_key, max(time_period) filter (obs_status = 'A' and obs_value is not null) as last_rate_date
from (select distinct series_key from setup_requests where series_key is not null) r
left join observations o on o.series_key = r.series_key
group by all
