with no_rates as (from observations where false), no_history as (from rate_history where false),
followed as (
    select * replace (is_active and currency in (select currency from {{tracked_currencies}}) as is_active)
    from rate_series
),
loaded as materialized {{reloaded_observations observations=no_rates rate_series=followed}},
first_history as materialized {{fully_merged_history observations=loaded rate_history=no_history}},
audit_span as (select date '1999-04-01' as first_day, date '2026-02-28' as last_day)
select currency_id, currency, spot_rate, tariff_rate, c.inverse_rate, c.updated_at, count(valid_from) as history_rows,
       max(valid_from) as last_valid_from, anomaly_count = 0 as published
from {{gated_currencies observations=loaded rate_history=first_history}} c left join first_history using (currency_id)
group by all
