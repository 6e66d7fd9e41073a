select s.*, nullif(count(o.rate_daily_id), 0) as daily_row_count, min(time_period) as start_time_period,
       max(time_period) as last_time_period, (count(o.rate_daily_id) > 0)::int as has_daily_data,
       (any_value(is_active) and count(o.rate_daily_id) = 0)::int as is_active_but_missing_daily,
       (date '2026-02-28' - max(time_period))::int as days_since_last_rate
from rate_series s left join observations o on o.series_key = s.series_key group by all
