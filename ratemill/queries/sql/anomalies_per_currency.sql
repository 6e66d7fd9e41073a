select currency_id, count(*) as anomaly_count from {{whole_audit}}
where status <> 'OK' and day between '2021-02-28' and '2026-02-28' group by all
