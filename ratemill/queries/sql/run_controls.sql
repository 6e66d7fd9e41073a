select run_date, (not exists (from tariff_snapshots) or
                  (run_date = last_day(run_date) and run_date not in (select asof_date from tariff_snapshots)))::int
           as snapshot_due,
       (select min(time_period) from observations) as source_min_date,
       (select max(time_period) from observations) as source_max_date, watermark,
       (select count(*) from {{whole_audit}} where status <> 'OK' and day between watermark and run_date)
           as anomaly_count
from (
    select watermark, unnest(['2025-11-30', '2026-01-31', '2026-02-27', '2026-02-28'])::date as run_date
    from {{sync_watermark}}
)
