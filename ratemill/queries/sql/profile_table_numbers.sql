select table_name, column_name, count(*) - count(x) as n_missing, count(x) / count(*) as complete_rate,
       avg(x) as mean_value, stddev_samp(x) as sd_value, min(x) as min_value, quantile_cont(x, 0.25) as p25,
       median(x) as median_value, quantile_cont(x, 0.75) as p75, max(x) as max_value
from (
    select 'observations' as table_name, unnest(['rate_daily_id', 'obs_value', 'decimals', 'unit_mult']) as column_name,
           unnest([rate_daily_id::double, obs_value, decimals, unit_mult]) as x
    from observations
    union all
    select 'rate_history', unnest(['history_id', 'currency_id', 'rate', 'inverse_rate']),
           unnest([history_id::double, currency_id, rate, inverse_rate])
    from rate_history
) group by all
