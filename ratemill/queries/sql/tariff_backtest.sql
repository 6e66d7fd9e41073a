with priced as (
    select month_start, o.currency, obs_value::double as actual,
           unnest(['TARIFF', 'STABLE_90D', 'STABLE_60D', 'STABLE_30D', 'LAST_KNOWN']) as method,
           unnest([tariff_rate, stable_rate_90d, stable_rate_60d, stable_rate_30d, last_known_rate]) as price
    from (select *, date_trunc('month', time_period)::date as month_start from observations where obs_value > 0) o
    asof join {{rolling_tariff_rates}} t on t.currency = o.currency and month_start > asof_date
)
select month_start, method, count(*) as n_points, count(distinct currency) as n_currencies,
       avg(abs(price - actual) / actual) as mean_error, max(abs(price - actual) / actual) as max_error
from priced group by all
