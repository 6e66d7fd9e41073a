select currency_id, valid_from, valid_to, rate, new_inverse as inverse_rate, 'etl' as modified_by,
       currency as source_currency, time_period as source_time_period
from {{source_history_rows}} where fits and time_period between '2025-01-01' and '2026-02-28'
