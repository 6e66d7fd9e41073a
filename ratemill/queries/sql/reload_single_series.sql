with chosen as materialized (
    from {{check_landing_files}} where series_key = 'EXR.D.QEL.EUR.SP00.A' and is_sound and file_date < '2026-02-28'
    order by file_date desc, file_id desc limit 1
)
select series_key, count(*) as row_count, count(obs_value) as value_count, sum(obs_value) as value_sum,
       min(time_period) as first_time_period, max(time_period) as last_time_period, source_file_id
from {{series_replaced}} group by all
