-- The observations with the series of the `chosen` files replaced. New rows have no id.
select rate_daily_id, series_key, currency, time_period, obs_value, obs_status, obs_com, title_compl,
       null::bigint as source_file_id
from observations where series_key not in (select series_key from chosen)
union all
select null, series_key, currency, time_period, obs_value, obs_status, obs_com, title_compl, file_id
from {{parse_feed_lines}} where file_id in (select file_id from chosen)
