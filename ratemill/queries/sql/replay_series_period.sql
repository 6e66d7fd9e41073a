with chosen as materialized (
    select file_id, series_key, coalesce(start_period, date '0001-01-01') as first_day,
           coalesce(end_period, date '9999-12-31') as last_day
    from {{check_landing_files}} join landing_files using (file_id, series_key)
    where coalesce(start_period, end_period) is not null and series_key in (select series_key from {{active_series}})
    qualify row_number() over (partition by series_key order by file_date desc, file_id desc) = 1 and is_sound
)
select series_key, currency, time_period, obs_value, obs_status, null::bigint as source_file_id
from observations o
where not exists (from chosen c where c.series_key = o.series_key and time_period between first_day and last_day)
union all
select g.series_key, currency, time_period, obs_value, obs_status, file_id
from {{parse_feed_lines}} g join chosen using (file_id) where time_period between first_day and last_day
