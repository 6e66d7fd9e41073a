select o.currency, o.time_period, max(b.time_period) as base_date, arg_max(b.obs_value, b.time_period) as base_rate,
       o.obs_value::double / base_rate::double as cross_rate
from observations o left join (from observations where currency = 'QEL' and obs_value > 0) b
    on b.time_period between o.time_period - 7 and o.time_period
where o.currency <> 'QEL' and o.obs_value > 0 group by o.currency, o.time_period, o.obs_value
