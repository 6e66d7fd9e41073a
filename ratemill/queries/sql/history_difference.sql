with merge_span as (select date '2026-01-01' as first_day, date '2026-02-28' as last_day),
source as materialized (from {{source_history_rows}} semi join merge_span on time_period between first_day and last_day),
actions as (
    select currency_id, valid_from, action from {{merged_history}} where action <> 'KEPT'
    union all
    select currency_id, valid_from, 'REJECTED' from source where not fits
),
anomalies as (
    select currency_id, rate_date as valid_from, status
    from {{whole_audit}} semi join merge_span on day between first_day and last_day
    where status <> 'OK'
)
select currency_id, c.currency, valid_from, obs_value, h.rate as stored_rate, status is not null as is_anomaly,
       coalesce(action, 'KEPT') as action
from actions full join anomalies using (currency_id, valid_from)
join currencies c using (currency_id)
left join source using (currency_id, valid_from)
left join rate_history h using (currency_id, valid_from)
