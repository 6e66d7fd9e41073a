with due as (
    select currency, first_rate, last_day(unnest(range(
        (select date_trunc('month', min(asof_date)) from tariff_snapshots), date '2026-02-01', interval 1 month
    ))) as month_end
    from (select currency, min(time_period) as first_rate from observations where obs_value is not null group by all)
)
select currency, month_end, month_end not in (select asof_date from tariff_snapshots) as whole_run_missed,
       (select max(asof_date) from tariff_snapshots s where s.currency = due.currency and asof_date < month_end)
           as previous_asof_date
from due
where first_rate <= month_end
  and not exists (from tariff_snapshots s where s.currency = due.currency and asof_date = month_end)
