with moments as (
    select 'observations' as table_name, 'time_period' as column_name, time_period::timestamp as moment
    from observations
    union all
    select 'rate_history', unnest(['valid_from', 'valid_to', 'created_at', 'updated_at']),
           date_trunc('second', unnest([valid_from, valid_to, created_at, updated_at]))
    from rate_history
)
select table_name, column_name, count(moment) as n_values, min(moment) as min_at, max(moment) as max_at,
       min(moment) + to_seconds((sum(seconds) - count(seconds) * min(seconds)) // count(seconds)) as mean_at,
       timestamp '1970-01-01' + to_seconds(floor(median(seconds))) as median_at
from (select *, epoch(moment)::bigint as seconds from moments) group by all
