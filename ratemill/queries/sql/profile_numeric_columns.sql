select file_name, position, column_name, count(*) - count(x) as n_missing, count(x) / count(*) as complete_rate,
       avg(x) as mean_value, stddev_samp(x) as sd_value, min(x) as min_value, quantile_cont(x, 0.25) as p25,
       median(x) as median_value, quantile_cont(x, 0.75) as p75, max(x) as max_value
from (select *, try_cast(cell as double) as x from {{typed_cells}})
where column_type = 'number' and lower(column_name) not in ('id', 'logid') group by all
