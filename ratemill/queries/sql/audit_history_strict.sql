select history_id, currency, time_period as rate_date, obs_value as source_value, h.rate as target_value,
       h.rate is distinct from obs_value::decimal(24, 12) as rate_differs,
       inverse_rate is distinct from true_inverse as inverse_differs, h.valid_to <> s.valid_to as valid_to_differs,
       h.rate is null or not rate_differs as passes_plain_audit
from {{source_history_rows}} s join rate_history h using (currency_id, valid_from)
where currency_id in (select currency_id from {{tracked_currencies}})
  and (rate_differs or inverse_differs or valid_to_differs)
