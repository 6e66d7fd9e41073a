select series_key, currency from rate_series where is_active
