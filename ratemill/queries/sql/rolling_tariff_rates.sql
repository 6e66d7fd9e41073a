with points as (
    select currency as id, time_period as moment, (obs_value::decimal(30, 6) * 1000000)::bigint as units
    from observations where obs_value is not null
)
select id as currency, moment as asof_date, (tariff::decimal(24) * 0.000001)::decimal(18, 6) as tariff_rate,
       window_days as tariff_rate_window_days, tariff_source as tariff_rate_source,
       (units::decimal(24) * 0.000001)::decimal(18, 6) as last_known_rate,
       (mean30::decimal(24) * 0.000001)::decimal(18, 6) as stable_rate_30d,
       (mean60::decimal(24) * 0.000001)::decimal(18, 6) as stable_rate_60d,
       (mean90::decimal(24) * 0.000001)::decimal(18, 6) as stable_rate_90d,
       n30 as nb_points_30d, n60 as nb_points_60d, n90 as nb_points_90d
from {{tariff_ladder}}
