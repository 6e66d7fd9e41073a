with found as materialized (from {{audit_history}} where status <> 'OK'),
differing as (from {{compare_layers}} where status <> 'MATCH')
select currency, daily_row_count, days_since_last_rate,
       (select count(*) from differing d where d.currency = c.currency) as differing_measures,
       (select count(*) from found f where f.currency = c.currency and status = 'MISSING_IN_TARGET') as missing_count,
       (select count(*) from found f where f.currency = c.currency and status = 'EXTRA_IN_TARGET') as extra_count,
       (select count(*) from found f where f.currency = c.currency and status = 'VALUE_MISMATCH') as mismatch_count,
       (select count(*) from found) as total_anomalies, if(exists (from found), 'WARNING', 'OK') as verdict
from (select currency from rate_series union select currency from currencies where currency is not null) c
left join {{series_summary}} using (currency)
