select t.currency, count(rate_daily_id) as row_count, count(obs_value) as present_count,
       count(obs_value) filter (obs_status = 'A') as published_count, count(*) filter (obs_value > 0) as positive_count
from {{tracked_currencies}} t left join observations o on o.currency = t.currency and year(time_period) = 2025
where t.currency is not null group by all
