with chosen as materialized {{files_to_reload}}
select series_key, currency, time_period, file_id,
       case when o.rate_daily_id is null then 'ADDED' when n.line_no is null then 'REMOVED' else 'REVISED' end
           as change_type,
       o.obs_value as old_value, o.obs_status as old_status, n.obs_value as new_value, n.obs_status as new_status
from (from observations join chosen using (series_key)) o
full join (from {{parse_feed_lines}} semi join chosen using (file_id)) n
    using (series_key, currency, time_period, file_id)
where change_type <> 'REVISED' or old_value is distinct from new_value or old_status is distinct from new_status
