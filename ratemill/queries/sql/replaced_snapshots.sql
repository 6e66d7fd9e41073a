-- The snapshots with those of 2026-01-31 taken again. New rows have no id.
from tariff_snapshots where asof_date <> '2026-01-31'
union all
select null, currency, date '2026-01-31', series_key, tariff_rate, tariff_rate_window_days from {{preview_snapshot}}
