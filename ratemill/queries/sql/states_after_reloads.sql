-- The active series after a reload on each of the `run_dates`, as of the last of them.
with sound as materialized (select file_id from {{check_landing_files}} where is_sound),
newest as (
    from {{dated_files}} join run_dates on landed_at::date <= run_date
    qualify row_number() over (partition by run_date, series_key order by file_date desc, file_id desc) = 1
),
chosen as materialized (
    select series_key, arg_max(file_id, run_date) as file_id
    from newest semi join sound using (file_id) semi join {{active_series}} using (series_key)
    group by series_key
),
reloaded as materialized (select * replace (coalesce(rate_daily_id, 0) as rate_daily_id) from {{series_replaced}})
select (select max(run_date) from run_dates) as run_date, currency, series_key, daily_row_count, last_rate_date,
       last_rate_value, tariff_rate, tariff_rate_source, (select count(*) from reloaded) as table_rows
from {{active_series}}
left join {{series_summary observations=reloaded}} using (currency, series_key)
left join {{series_last_rate observations=reloaded}} using (currency, series_key)
left join {{series_tariff_rates observations=reloaded}} using (currency, series_key)
