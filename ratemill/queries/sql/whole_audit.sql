-- The audit over all dates.
select case when t.valid_from is null then 'MISSING_IN_TARGET' when s.time_period is null then 'EXTRA_IN_TARGET'
            when obs_value::decimal(24, 12) <> rate then 'VALUE_MISMATCH' else 'OK' end as status,
       coalesce(t.currency, s.currency) as currency, coalesce(valid_from, time_period::timestamp) as rate_date,
       obs_value as source_value, rate as target_value, history_id as target_id,
       coalesce(t.currency_id, s.currency_id) as currency_id, rate_date::date as day
from (from observations join {{tracked_currencies}} using (currency) where obs_value is not null) s
full join (from rate_history join (select currency_id, currency from currencies) using (currency_id)) t
    on t.currency = s.currency and valid_from = time_period::timestamp
