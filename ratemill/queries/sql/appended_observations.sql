-- The rows that an incremental load adds, without their ids.
select null::bigint as rate_daily_id, series_key, currency, time_period, obs_value, obs_status, last_rate_date
from {{parse_feed_lines}} g left join {{last_rate_dates}} using (series_key)
where file_id in (select file_id from {{files_to_reload}}) and coalesce(time_period > last_rate_date, true)
  and not exists (from observations o where o.currency = g.currency and o.time_period = g.time_period)
