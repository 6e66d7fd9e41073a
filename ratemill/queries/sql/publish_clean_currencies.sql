with blocked as (
    select currency_id, count(*) as anomaly_count from {{whole_audit}}
    where status <> 'OK' and day between '2026-02-01' and '2026-02-28' group by all
)
from (
    select currency_id, currency, anomaly_count, 'BLOCKED' as outcome, spot_rate, tariff_rate, inverse_rate
    from currencies join blocked using (currency_id)
    union all
    select currency_id, currency, 0, if(changed, 'UPDATED', 'UNCHANGED'), spot_rate, tariff_rate, inverse_rate
    from {{refresh_current_rates}} anti join blocked using (currency_id)
) semi join {{tracked_currencies}} using (currency_id)
