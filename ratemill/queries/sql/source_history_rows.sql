-- Every source rate of a known currency as a history row, and whether it `fits` the business type.
select currency_id, currency, time_period, obs_value, time_period::timestamp as valid_from,
       valid_from + interval 1 day - interval 3 milliseconds as valid_to,
       (obs_value::decimal(30, 6) * 1000000)::hugeint as millionths,
       round((10000000000000000000 // nullif(millionths, 0))::decimal(22) * 0.0000000000001, 12) as true_inverse,
       try_cast(obs_value as decimal(18, 12)) as rate, try_cast(true_inverse as decimal(18, 12)) as new_inverse,
       rate is not null and (new_inverse is not null or obs_value = 0) as fits
from observations join (select currency_id, currency from currencies) using (currency)
where obs_value is not null
