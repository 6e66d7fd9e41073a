select file_id, count(*) as n_rows, min(time_period) as first_time_period, max(time_period) as last_time_period,
       count(*) - count(obs_value) as n_missing, count(*) - count(distinct (series_key, time_period)) as n_repeated,
       min(obs_value) as min_value, max(obs_value) as max_value, avg(obs_value) as mean_value,
       median(obs_value::double) as median_value
from {{parse_feed_lines}} group by all
