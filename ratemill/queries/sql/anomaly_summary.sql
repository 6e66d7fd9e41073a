select status, currency, count(*) as anomaly_count, min(rate_date) as first_rate_date, max(rate_date) as last_rate_date
from {{audit_history}} where status <> 'OK' group by all
