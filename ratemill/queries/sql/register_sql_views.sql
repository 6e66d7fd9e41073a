with relations as (
    select 'series_last_rate' as relation_name, currency, last_rate_value::decimal(38, 12) as amount
    from {{series_last_rate}}
    union all select 'currency_last_rate', currency, last_rate_value from {{currency_last_rate}}
    union all select 'series_summary', currency, daily_row_count from {{series_summary}}
    union all select 'series_stable_rates', currency, stable_rate_90d from {{series_stable_rates}}
    union all select 'currency_stable_rates', currency, stable_rate_90d from {{currency_stable_rates}}
    union all select 'series_tariff_rates', currency, tariff_rate from {{series_tariff_rates}}
    union all select 'currency_tariff_rates', currency, tariff_rate from {{currency_tariff_rates}}
    union all select 'prepare_daily_rates', source_currency, rate from {{prepare_daily_rates}}
    where source_time_period between '2025-12-01' and '2026-01-31'
    union all select 'audit_history', currency, source_value from {{whole_audit}}
    where day between '2025-12-01' and '2026-01-31'
)
select name as relation_name, count(relations.relation_name) as row_count, count(distinct currency) as currency_count,
       sum(amount) as value_sum
from unnest([
    'series_last_rate', 'currency_last_rate', 'series_summary', 'series_stable_rates', 'currency_stable_rates',
    'series_tariff_rates', 'currency_tariff_rates', 'prepare_daily_rates', 'audit_history'
]) names(name) left join relations on relations.relation_name = name
group by name
