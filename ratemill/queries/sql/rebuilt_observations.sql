-- The observations after replaying every sound file from oldest to newest. Rows have no id.
with no_rates as (from observations where false), sound as materialized (
    select file_id, f.series_key, file_date, coalesce(start_period, date '0001-01-01') as first_day,
           coalesce(end_period, date '9999-12-31') as last_day
    from {{check_landing_files observations=no_rates}} join landing_files f using (file_id)
    where is_sound and f.series_key in (select series_key from rate_series)
)
select null::bigint as rate_daily_id, f.series_key, currency, time_period,
       coalesce(l.obs_value, 0)::decimal(18, 6) as obs_value, obs_status, file_id as source_file_id,
       l.obs_value is null as was_empty
from {{parse_feed_lines}} l join sound f using (file_id)
where time_period between f.first_day and f.last_day and not exists (
    from sound newer
    where newer.series_key = f.series_key and time_period between newer.first_day and newer.last_day
      and (newer.file_date > f.file_date or newer.file_date = f.file_date and newer.file_id > f.file_id)
)
