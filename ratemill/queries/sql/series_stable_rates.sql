select currency, series_key, asof_date, columns('^(stable_rate|nb_points)_') from {{series_tariff_rates}}
