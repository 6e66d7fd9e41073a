select currency, period_type, date_trunc(period_type, time_period)::date as period_start, count(*) as n_points,
       (((sum(obs_value) * 1000000)::hugeint // count(*))::decimal(24) * 0.000001)::decimal(18, 6) as mean_rate,
       min(obs_value) as min_rate, max(obs_value) as max_rate, arg_min(obs_value, time_period) as first_rate,
       arg_max(obs_value, time_period) as last_rate
from (select *, unnest(['MONTH', 'YEAR']) as period_type from observations where obs_value is not null) group by all
