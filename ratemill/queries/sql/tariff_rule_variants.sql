with published_only as (from observations where obs_status = 'A'),
positive_only as (from observations where obs_value > 0),
zero_filled as (select * replace (coalesce(obs_value, 0) as obs_value) from observations),
variants as (
    select 'present' as variant_name, * from {{latest_tariffs}}
    union all select 'published', * from {{latest_tariffs observations=published_only}}
    union all select 'positive', * from {{latest_tariffs observations=positive_only}}
    union all select 'empty_as_zero', * from {{latest_tariffs observations=zero_filled}}
)
select v.currency, v.variant_name, v.asof_date, v.tariff_rate, v.tariff_rate_window_days,
       v.tariff_rate::decimal(38, 6) - p.tariff_rate as difference
from variants v left join variants p on p.currency = v.currency and p.variant_name = 'present'
