select m.asof_date, m.currency, series_key, t.asof_date as anchor_date, tariff_rate, tariff_rate_window_days
from (
    select currency, last_day(unnest(range(date '1999-04-01', date '2026-03-01', interval 1 month))) as asof_date
    from (select distinct currency from observations)
) m
asof join {{rolling_tariff_rates}} t on t.currency = m.currency and m.asof_date >= t.asof_date
join observations o on o.currency = t.currency and o.time_period = t.asof_date
