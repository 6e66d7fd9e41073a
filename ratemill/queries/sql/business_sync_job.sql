with sync_span as (select watermark as first_day, date '2026-02-28' as last_day from {{sync_watermark}}),
synced as materialized {{synced_history}},
remaining as (
    from {{whole_audit rate_history=synced}} join sync_span on day between first_day and last_day where status <> 'OK'
)
select currency_id, currency, spot_rate, tariff_rate, inverse_rate,
       (select count(*) from synced h where h.currency_id = c.currency_id and action = 'INSERTED') as rows_inserted,
       (select count(*) from synced h where h.currency_id = c.currency_id and action = 'UPDATED') as rows_updated,
       (select count(*) from remaining r where r.currency_id = c.currency_id) as anomalies_left,
       (select first_day from sync_span) as watermark, anomaly_count = 0 as published
from {{gated_currencies rate_history=synced audit_span=sync_span}} c
