with levels as (
    select currency, time_period,
           if(count(*) over recent = 21, quantile_disc(obs_value, 0.5) over recent, null) as middle
    from observations where obs_value > 0
    window recent as (partition by currency order by time_period rows 20 preceding)
)
select o.currency, o.time_period, obs_value, middle as recent_median,
       if(obs_value <= 0, 'NON_POSITIVE', 'SPIKE') as reason
from observations o asof left join levels l on l.currency = o.currency and o.time_period > l.time_period
where obs_value <= 0 or 5 * abs(obs_value::decimal(24, 6) - middle) > middle
