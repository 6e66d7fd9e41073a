with reloaded as materialized {{reloaded_observations}},
snapshot_codes as (
    select currency from tariff_snapshots where asof_date <> '2026-02-28'
    union all select distinct currency from reloaded where obs_value is not null
),
sync_span as (select watermark as first_day, date '2026-02-28' as last_day from {{sync_watermark}}),
synced as materialized {{synced_history observations=reloaded}}
select currency_id, spot_rate, (select count(*) from reloaded o where o.currency = c.currency) as observation_rows,
       (select count(*) from snapshot_codes s where s.currency = c.currency) as snapshot_rows,
       coalesce(n, 0) as history_rows, coalesce(touched, 0) as history_rows_touched, history_rate_sum
from {{gated_currencies observations=reloaded rate_history=synced audit_span=sync_span}} c
left join (
    select currency_id, count(*) as n, count(*) filter (updated_at = '2026-02-28 18:00:00') as touched,
           sum(rate) as history_rate_sum
    from synced group by all
) using (currency_id)
