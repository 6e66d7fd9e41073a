select currency_id, currency, asof_date, columns('^(stable_rate|nb_points)_') from {{currency_tariff_rates}}
