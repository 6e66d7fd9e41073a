select date '2026-02-28' as asof_date, currency, series_key, t.asof_date as anchor_date, tariff_rate,
       tariff_rate_window_days
from {{series_tariff_rates}} t qualify t.asof_date = max(t.asof_date) over (partition by currency)
