with merge_span as (select date '2026-01-01' as first_day, date '2026-02-28' as last_day), merged as {{merged_history}}
select currency_id,
       case when status <> 'EXTRA_IN_TARGET' then 'OVERFLOW'
            when currency_id not in (select currency_id from {{tracked_currencies}}) then 'UNTRACKED_CURRENCY'
            when rate_date <> day then 'NOT_MIDNIGHT' else 'NO_SOURCE_VALUE' end as cause,
       currency, count(*) as row_count, min(day) as first_date, max(day) as last_date
from {{whole_audit rate_history=merged}} join merge_span on day between first_day and last_day
where status <> 'OK' group by 1, 2, 3
