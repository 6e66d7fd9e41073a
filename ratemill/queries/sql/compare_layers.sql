with source as (
    select currency, 'last_rate' as measure, last_rate_value as source_value from {{series_last_rate}}
    union all
    select currency, unnest(['stable_rate_30d', 'stable_rate_60d', 'stable_rate_90d', 'tariff_rate']),
           unnest([stable_rate_30d, stable_rate_60d, stable_rate_90d, tariff_rate])
    from {{latest_tariffs}}
), business as (
    select currency, 'last_rate' as measure, last_rate_value as business_value from {{currency_last_rate}}
    union all
    select currency, unnest(['stable_rate_30d', 'stable_rate_60d', 'stable_rate_90d', 'tariff_rate']),
           unnest([stable_rate_30d, stable_rate_60d, stable_rate_90d, tariff_rate])
    from {{currency_tariff_rates}}
)
select currency, measure, source_value, business_value, business_value::decimal(38, 12) - source_value as difference,
       case when abs(difference) <= 0.000001 then 'MATCH' when difference is not null then 'DIFFERENT'
            when source_value is null then 'BUSINESS_ONLY' else 'SOURCE_ONLY' end as status
from source full join business using (currency, measure)
where currency is not null and (source_value is not null or business_value is not null)
