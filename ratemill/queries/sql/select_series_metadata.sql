select series_key, currency, time_format, decimals, source_agency, title, title_compl, unit, unit_mult
from (select *, split(series_key, '.') as k from observations)
where k[:2] = ['EXR', 'D'] and k[4:] = ['EUR', 'SP00', 'A']
qualify row_number() over (partition by series_key order by time_period desc, rate_daily_id desc) = 1
