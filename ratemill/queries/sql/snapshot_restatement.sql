select s.currency, s.asof_date, s.tariff_rate as stored_rate, s.tariff_rate_window_days as stored_window_days,
       t.tariff_rate as restated_rate, t.tariff_rate_window_days as restated_window_days,
       t.tariff_rate::decimal(38, 6) - s.tariff_rate as difference
from tariff_snapshots s
asof left join {{rolling_tariff_rates}} t on t.currency = s.currency and s.asof_date >= t.asof_date
