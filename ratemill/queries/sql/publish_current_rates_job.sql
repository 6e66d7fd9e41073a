with whole_month as (select date '2026-02-01' as first_day, date '2026-02-28' as last_day),
one_day as (select date '2026-02-28' as first_day, date '2026-02-28' as last_day)
select * exclude (currency, changed, anomaly_count), if(anomaly_count = 0, 'PUBLISHED', 'SKIPPED') as outcome,
       anomaly_count, count(*) filter (changed) over (partition by range_start) as rows_updated
from (
    select date '2026-02-01' as range_start, * from {{gated_currencies audit_span=whole_month}}
    union all
    select date '2026-02-28', * from {{gated_currencies audit_span=one_day}}
)
