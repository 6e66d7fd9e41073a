-- The currencies after a publish that needs the days of `audit_span` (first_day, last_day) to be clean.
with gate as materialized (
    select count(*) as n from {{whole_audit}} join audit_span on day between first_day and last_day where status <> 'OK'
)
select *, (from gate) as anomaly_count from (
    from {{refresh_current_rates}} where (from gate) = 0
    union all
    select currency_id, currency, spot_rate, tariff_rate, inverse_rate, modified_by, updated_at, false
    from currencies where (from gate) > 0
)
