-- Each currency's tariff at its last rate.
from {{rolling_tariff_rates}} qualify asof_date = max(asof_date) over (partition by currency)
