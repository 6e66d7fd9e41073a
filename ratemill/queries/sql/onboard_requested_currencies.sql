with all_series as materialized {{seed_series}},
all_codes as materialized (select *, null::timestamp as updated_at from {{seed_currencies}}),
new_codes as materialized (
    select currency, bool_or(is_series) as series_added, bool_or(not is_series) as currency_added from (
        select currency, true as is_series from all_series anti join rate_series using (rate_series_id)
        union all
        select currency, false from all_codes anti join currencies using (currency_id)
    ) group by all
),
new_series as (from all_series semi join new_codes using (currency)),
new_tracked as (from all_codes semi join new_codes using (currency) where is_active and not is_reference),
loaded as materialized {{reloaded_observations rate_series=new_series}},
whole_past as materialized {{fully_merged_history observations=loaded currencies=new_tracked}},
findings as materialized (
    from {{whole_audit observations=loaded currencies=new_tracked rate_history=whole_past}} where status <> 'OK'
),
gated as (
    select * replace (
        currency_id in (select currency_id from new_tracked except select currency_id from findings) as is_active
    ) from all_codes
)
select n.*, (select count(*) from loaded o where o.currency = n.currency) as observation_rows,
       (select count(*) from whole_past h where h.currency_id = c.currency_id) as history_rows,
       case when n.currency in (select currency from new_tracked)
            then (select count(*) from findings f where f.currency_id = c.currency_id) end as anomalies_left,
       spot_rate, tariff_rate, inverse_rate
from new_codes n left join {{refresh_current_rates currencies=gated rate_history=whole_past}} c using (currency)
