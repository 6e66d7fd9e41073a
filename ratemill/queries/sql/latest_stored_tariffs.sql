select series_key, currency, asof_date, tariff_rate, tariff_rate_window_days from tariff_snapshots
qualify row_number() over (partition by series_key order by asof_date desc, rate_tariff_monthly_id desc) = 1
