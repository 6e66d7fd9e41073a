with usable as (from rate_history semi join {{tracked_currencies}} using (currency_id) where rate > 0),
calendar as (
    select currency_id, unnest(generate_series(first_day, date '2026-02-28', interval 1 day))::date as rate_date
    from (select currency_id, greatest(min(valid_from)::date, date '1999-04-01') as first_day from usable group by all)
)
select c.currency_id, rate_date, rate, history_id, (rate_date - valid_from::date)::int as age_days
from calendar c asof join usable u on u.currency_id = c.currency_id and rate_date + interval 1 day > valid_from
