with deliveries as (
    select g.series_key, time_period, file_id, file_date, obs_value
    from {{parse_feed_lines}} g join {{dated_files}} using (file_id)
    qualify line_no = max(line_no) over (partition by file_id, g.series_key, time_period)
), changes as (
    select * rename (obs_value as new_value), lag(obs_value) over trail as old_value from deliveries
    window trail as (partition by series_key, time_period order by file_date, file_id)
    qualify row_number() over trail > 1 and old_value is distinct from obs_value
)
select series_key, time_period,
       (row_number() over (partition by series_key, time_period order by file_date, file_id))::int as revision_no,
       file_id, file_date, old_value, new_value
from changes
