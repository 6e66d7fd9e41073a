select file_name, position, column_name, count(moment) as n_values, min(moment) as min_at, max(moment) as max_at,
       min(moment) + to_seconds((sum(seconds) - count(seconds) * min(seconds)) // count(seconds)) as mean_at,
       timestamp '1970-01-01' + to_seconds(floor(median(seconds))) as median_at
from (select *, epoch(moment)::bigint as seconds from {{typed_cells}})
where column_type in ('date', 'timestamp') group by all
