select currency, time_period, obs_value, currency_id
from observations join {{tracked_currencies}} using (currency) where obs_value is not null
