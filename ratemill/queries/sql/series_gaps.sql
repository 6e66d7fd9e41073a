with steps as (
    select currency, time_period as last_before,
           lead(time_period) over (partition by currency order by time_period) as first_after
    from observations where freq = 'D' and obs_value is not null
), gaps as (
    select *, len([d for d in range(last_before + 1, first_after, interval 1 day) if isodow(d) <= 5])::int
        as missing_weekdays
    from steps
)
select *, (
    select count(*) from observations o
    where o.currency = gaps.currency and obs_status = 'H' and time_period > last_before and time_period < first_after
) as holiday_rows
from gaps where missing_weekdays > 0
